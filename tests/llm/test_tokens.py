"""Tests for piecewise encoding, incremental token counting and the token store."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, xxhash64
from tokenizers import Tokenizer

from tallytide.llm import encoding, queries, token_counts
from tallytide.llm.token_store import TokenStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    table,
)

BYTE_LEVEL_TOKENIZER_PATH = encoding.resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
WORD_LEVEL_TOKENIZER_PATH = encoding.resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
FRAGMENTS = [
    *"ab Z  \n\n\t.,!%'s7ßÜ\r\x1c\x85\xa0 　́éàΣİ语😀",
    "<|endoftext|>",
    "'ll",
    "the",
]
EDITS_SCHEMA = "doc_id long, start long, stop long, replacement string"


def reference_token_ids(tokenizer_path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def random_fragment_text(rng, max_fragments: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


def encode_per_document(encoder, texts) -> list[list[int]]:
    pieces = encoder.encode(pa.array(texts))
    return [
        token_ids.tolist()
        for token_ids in np.split(pieces.ids, pieces.id_offsets[pieces.firsts[1:-1]])
    ]


@pytest.mark.parametrize("path", [BYTE_LEVEL_TOKENIZER_PATH, WORD_LEVEL_TOKENIZER_PATH])
def test_piecewise_encoding_matches_full_text_encoding(chance, monkeypatch, path):
    monkeypatch.setattr(encoding, "CACHE_BYTES", 10_000)
    encoder = encoding.PieceEncoder(Path(path).read_text(encoding="utf-8"))
    assert len(encoder.encode(pa.array(["one, two three"])).byte_offsets) == 5
    for _ in range(3):
        texts = [random_fragment_text(chance, 25) for _ in range(1500)]
        assert encode_per_document(encoder, texts) == reference_token_ids(path, texts)


def test_encodes_full_text_when_tokenizer_does_not_support_splitting(chance, tmp_path):
    tokenizer_config = json.loads(
        Path(BYTE_LEVEL_TOKENIZER_PATH).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    texts = [random_fragment_text(chance, 25) for _ in range(200)]
    assert encode_per_document(
        encoding.PieceEncoder(path.read_text()), texts
    ) == reference_token_ids(str(path), texts)


def reference_apply_edits(text, edits):
    parts, cursor = [], 0
    for _, start, stop, replacement in sorted(edits):
        start, stop = (min(bound, len(text or "")) for bound in (start, stop))
        if start >= cursor:
            parts += (text or "")[cursor:start], replacement
            cursor = stop
    return "".join(parts) + (text or "")[cursor:] if parts else text


@pytest.mark.parametrize("path", [BYTE_LEVEL_TOKENIZER_PATH, WORD_LEVEL_TOKENIZER_PATH])
def test_token_counts_match_reference_after_successive_edit_batches(
    spark, chance, tmp_path, path
):
    texts = (
        EDGE_CASE_TEXTS
        + [random_fragment_text(chance, 400) for _ in range(60)]
        + [random_text(chance, 20_000)]
    )
    indexed_df = token_counts.with_token_trees(
        make_documents_df(spark, enumerate(texts)), path
    )
    for batch_id in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            starts = chance.choices(range(len(text or "") + 3), k=chance.randint(0, 6))
            doc_edits = [
                (
                    doc_id,
                    start,
                    start + chance.choice([0, 1, 5, 300]),
                    random_fragment_text(chance, chance.choice([2, 400])),
                )
                for start in starts
            ]
            texts[doc_id] = reference_apply_edits(text, doc_edits)
            edits += doc_edits
        pending_df = token_counts.with_edits(
            indexed_df, table(spark, edits, EDITS_SCHEMA)
        )
        token_counts.apply_edits(pending_df, path).write.parquet(
            str(tmp_path / str(batch_id))
        )
        indexed_df = spark.read.parquet(str(tmp_path / str(batch_id)))
        rows = indexed_df.orderBy("doc_id").collect()
        assert [row.text for row in rows] == texts
        assert [row.n_tokens for row in rows] == [
            len(ids) for ids in reference_token_ids(path, texts)
        ]
    assert_extra_columns_preserved(indexed_df)


def test_edit_reencodes_only_surrounding_text(spark, chance):
    text = random_text(chance, 30_000)
    edits = [
        (1, 70_000, 70_003, None),
        (1, 70_001, 70_009, "overlaps"),
        (1, 9, 3, "x"),
        (1, None, 3, "x"),
    ]
    indexed_df = token_counts.with_token_trees(
        make_documents_df(spark, [(1, text)] * 2), BYTE_LEVEL_TOKENIZER_PATH
    )
    pending_df = token_counts.with_edits(indexed_df, table(spark, edits, EDITS_SCHEMA))
    first, second = token_counts.apply_edits(
        pending_df, BYTE_LEVEL_TOKENIZER_PATH
    ).collect()
    assert first == second and first.text == text[:70_000] + text[70_003:]
    assert first.n_edits == 1 and 0 < first.reencoded_chars < 300


def test_token_counts_before_and_after_masking(spark, tmp_path):
    # The address is made up for the test.
    texts = ["write to someone@mail.example today", None, "nothing personal"]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.edited_token_counts(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [
        len(ids) for ids in reference_token_ids(BYTE_LEVEL_TOKENIZER_PATH, texts)
    ]
    masked_texts = ["write to <EMAIL> today", *texts[1:]]
    assert [row.n_tokens_edited for row in rows] == [
        len(ids) for ids in reference_token_ids(BYTE_LEVEL_TOKENIZER_PATH, masked_texts)
    ]


def test_stores_tokens_in_doc_id_order(spark, chance, tmp_path, many_partitions):
    texts = (
        EDGE_CASE_TEXTS
        + [random_fragment_text(chance, 80) for _ in range(200)]
        + [random_text(chance, 30_000)]
    )
    rows = [(None, "no id"), *((3 * i - 50, text) for i, text in enumerate(texts))]
    rows.append(rows[-1])
    make_documents_df(spark, chance.sample(rows, len(rows))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    token_sequences = [
        [*ids, queries.END_ID]
        for ids in reference_token_ids(
            WORD_LEVEL_TOKENIZER_PATH, [text for _, text in rows]
        )
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, token_sequences), initial=0), token_sequences
        )
    ]
    assert (
        queries.stored_tokens(spark, str(tmp_path)).orderBy("start").collect()
        == expected
    )


def test_lookup_skips_orc_stripes_with_shuffled_doc_ids(spark, tmp_path, configure):
    docs_df = spark.range(12_000).select(
        col("id").alias("doc_id"), md5(F.hex("id")).alias("text")
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(
        docs_df, WORD_LEVEL_TOKENIZER_PATH, 2, [xxhash64("doc_id")], stripe_bytes=2**16
    )
    files = [orc.ORCFile(path) for path in (tmp_path / "shards").glob("*.orc")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {file.row_index_stride for file in files} == {1000}
    assert store.index().agg(F.sum("n_docs")).first()[0] == 12_000

    configure({"spark.sql.adaptive.enabled": False})
    result_df = store.lookup([6000])
    assert [row.doc_id for row in result_df.collect()] == [6000]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 2000

    with pytest.raises(AnalysisException, match="already exists"):
        store.write(docs_df, WORD_LEVEL_TOKENIZER_PATH, 2)


def test_reads_arbitrary_token_ranges(spark, chance, tmp_path, many_partitions):
    texts = [random_text(chance, chance.randint(0, 20)) for _ in range(90)]
    token_stream = [
        token
        for ids in reference_token_ids(WORD_LEVEL_TOKENIZER_PATH, texts)
        for token in [*ids, 2]
    ]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_documents_df(spark, enumerate(texts)), WORD_LEVEL_TOKENIZER_PATH, 2
    )
    for start, stop in [
        (0, 1),
        (500, 2000),
        (2000, 10**12),
        (9, 9),
        (9, 3),
        (len(token_stream), 10**6),
    ]:
        rows = sorted(store.between(start, stop).collect(), key=lambda row: row.start)
        indexed_tokens = [
            pair for row in rows for pair in enumerate(row.ids, row.start)
        ]
        assert indexed_tokens == list(enumerate(token_stream))[start:stop]
        assert all(row.n_tokens == len(row.ids) > 0 for row in rows)
