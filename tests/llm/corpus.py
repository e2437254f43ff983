"""Helpers for building small test corpora. All text here is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne ru sa ti vo ze an el or üb ña".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "é" * 300,
    "语言模型" * 80,
    "😀 " * 60,
    "a  b\r\nc\x0b\x0cd",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key note id tag node root size weight content start stop label count col pos before range lot "
    "turn row mentions edited kind value shard offset digest text_hash epoch_ name"
).split()


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = table(spark, rows, schema)
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_extra_columns_preserved(df: DataFrame, *output_cols: str) -> None:
    extra_cols_df = df.select(
        [name for name in CONFLICTING_COLUMNS if name not in output_cols]
    )
    assert {value for row in extra_cols_df.distinct().collect() for value in row} == {
        "mine"
    }


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=num_words)
    return "".join(
        word + sep for word, sep in zip(random_words(rng, num_words), separators)
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    words = text.split(" ")
    for word in random_words(rng, num_replacements):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def add_typos(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "aeiklmnoq"
) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", rng.choice(alphabet)])
        text = text[:pos] + replacement + text[pos + rng.randint(0, 1) :]
    return text


def levenshtein(pattern: str, text: str, anywhere: bool = False) -> int:
    """Compute edit distance by dynamic programming. With `anywhere`, match any substring of `text`."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def run_sql(sql: str, data_dir: Path, table_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
        return pa.table(conn.sql(sql))
