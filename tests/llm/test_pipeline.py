from collections import Counter
from itertools import accumulate
from zlib import crc32

import pytest
from pyspark.sql.functions import col, explode, lit, when

import corpus_pipeline
from tallytide.llm import queries
from tallytide.llm.__main__ import main
from tallytide.llm.token_store import TokenStore
from tallytide.workspace import pin
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    replace_random_words,
    table,
)

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
JOBS = [*queries.JOBS.values(), corpus_pipeline.run]


def write_tables(spark, data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        table(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_cli_persists_configured_token_store(spark, configure, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[(7, "", None)])
    configure({queries.TOKEN_STORE_CONF: f"{tmp_path}/tokens"})
    main(["stored_tokens", "--data", data_dir, "--output", f"{tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").count() == 1
    assert TokenStore(spark, f"{tmp_path}/tokens").read().collect() == [
        (7, 0, 1, [queries.END_ID])
    ]


def test_each_stage_produces_expected_output(spark, chance, tmp_path, many_partitions):
    benchmark_text = random_text(chance, 40)
    clean = (
        [random_text(chance, 120) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + [random_text(chance, 6000)]
    )
    # The insult is made up for the test.
    toxic = [
        f"{random_text(chance, 50)} grubwit {random_text(chance, 50)}"
        for _ in range(25)
    ]
    duplicates = [clean[0], clean[1], replace_random_words(chance, clean[1], 1)]
    contaminated = [
        f"{random_text(chance, 90)} {benchmark_text}",
        f"{replace_random_words(chance, benchmark_text, 1)} {random_text(chance, 90)}",
    ]
    texts = clean + contaminated + duplicates + toxic
    rows = [
        (doc_id, text, ["a", "b", "b", None][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, 1, int(text in toxic)) for doc_id, text in enumerate(texts)]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )

    conflicting_columns = dict.fromkeys(
        ["score", "matches", "position", "epoch", "target"], lit("mine")
    )
    stage_dfs = [
        make_documents_df(spark, rows + rows[5:6], SCHEMAS["documents"]).withColumns(
            conflicting_columns
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(pin(stage(spark, stage_dfs[-1], data_dir)))
    ids_by_stage = [
        sorted(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]

    assert ids_by_stage[1] == sorted(
        [5, *range(len(clean + contaminated + duplicates))]
    )
    assert ids_by_stage[2] == list(range(len(clean + contaminated)))
    assert ids_by_stage[3] == list(range(len(clean)))
    assert set(Counter(ids_by_stage[4]).values()) == {1, 2}
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:5])
    assert_extra_columns_preserved(stage_dfs[4])

    positions_df = queries.build_standard_mix(stage_dfs[3]).select(
        explode("positions"), "source", "doc_id"
    )
    stored_rows = stage_dfs[5].orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        row.doc_id for row in positions_df.sort(positions_df.columns).collect()
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, job):
    data_dir = str(data_root / "sf0.001")
    flipped_labels = {
        name: when(queries.held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    labels_df, docs_df = (
        queries.read(spark, data_dir, name) for name in ("labels", "documents")
    )
    labels_df.withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(job(spark, str(tmp_path)), job(spark, data_dir))


def test_deduplicates_training_labels(spark, tmp_path):
    labels = [
        (doc_id, label, 0) for doc_id in range(12) for label in (0, 1, 1, 7, None)
    ]
    table(spark, labels, SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert sorted(
        queries.load_training_labels(spark, str(tmp_path), "quality").collect()
    ) == [(doc_id, 1) for doc_id in range(12) if crc32(str(doc_id).encode()) % 4 != 2]
