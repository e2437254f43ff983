"""Batch boundaries, arrival order, restarts and crashes must not change a stream's result."""

import os
from datetime import timedelta
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallytide import schemas
from tallytide.queries.definitions import load_sql_definition
from tallytide.sources.dataset import TABLES, read_table, stream_folder, stream_table
from tallytide.sources.tables import ParquetFolder
from tallytide.sources.versioned import IdempotencyKey
from tallytide.streaming import closing, jobs, metrics, rollups
from tests.comparing import assert_same_rows, run_sql
from tests.crashing import crash_at_commit
from tests.rows import (
    INT64_MAX,
    make_arrow_table,
    at,
    collect_multiset,
    make_df,
    parse_naive_datetime,
)

# (job class, reference SQL definition name, commits per batch)
JOBS = [
    (rollups.ResponseRollups, "stream_rollup", 2),
    (rollups.SliceRollups, "stream_rollup_upsert", 1),
    (rollups.PeriodRollups, "stream_period_rollup", 1),
    (rollups.SlidingRollups, "stream_sliding_rollup", 1),
    (metrics.MetricLoader, "stream_load_metrics", 3),
    (metrics.HourlyAggregates, "stream_hourly_sum", 1),
    (metrics.HourlyIncrements, "stream_hourly_increment", 1),
    (metrics.TopValues, "stream_top_values", 1),
    (metrics.LatestValues, "stream_latest_values", 1),
    (metrics.HostSessions, "stream_host_sessions", 1),
    (metrics.OverloadAlerts, "stream_pressure_alerts", 2),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    ("job", "name", "commits"), JOBS, ids=[name for _, name, _ in JOBS]
)
def test_out_of_order_batches_with_crash_and_replay(
    spark, odd_dir, inbox, job, name, commits
):
    rows = pq.read_table(f"{odd_dir}/{job.INPUT}.parquet")
    permutation = Random(1).sample(range(len(rows)), len(rows))

    def create_job():
        return job(spark, inbox.parent / "job")

    def stage_batch(batch_id):
        pq.write_table(
            rows.take(permutation[batch_id::3]), inbox / f"{batch_id}.parquet"
        )
        return stream_folder(spark, inbox, TABLES[job.INPUT], max_batch_bytes=1)

    create_job().catch_up(stage_batch(0))
    with pytest.raises(StreamingQueryException, match="Crash"), crash_at_commit(
        commits
    ):
        create_job().catch_up(stage_batch(1))
    create_job().catch_up(stage_batch(2))
    create_job().apply(
        spark.read.parquet(str(inbox / "2.parquet")), IdempotencyKey("stream", 2)
    )

    assert_same_rows(create_job().result(), run_sql(load_sql_definition(name), odd_dir))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (job, name)
        for job, name, _ in JOBS
        if issubclass(job, jobs.IncrementalAggregationJob)
    ],
)
def test_small_batch_writes_incrementally_and_compaction_preserves_result(
    spark, odd_dir, tmp_path, job, name
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    rows = pq.read_table(f"{odd_dir}/{job.INPUT}.parquet")
    history, batch = (spark.createDataFrame(part) for part in (rows[5:], rows[:5]))
    job_instance = job(spark, tmp_path)
    job_instance.apply(history, IdempotencyKey("stream", 0))
    rows_before = count_stored_rows()
    job_instance.apply(batch, IdempotencyKey("stream", 1))
    assert (
        count_stored_rows() - rows_before
        <= job_instance.summarise(batch).count()
        < rows_before
    )

    job_instance.compact()
    assert (
        job_instance.table.read().count()
        == job_instance.combine(job_instance.table.read()).count()
    )
    assert_same_rows(job_instance.result(), run_sql(load_sql_definition(name), odd_dir))


def test_replay_completes_partially_written_parquet_table(spark, odd_dir, tmp_path):
    target = ParquetFolder(spark, tmp_path / "table", rollups.RESPONSE_ROLLUPS_SCHEMA)
    responses = read_table(spark, odd_dir, "api_responses")
    for batch in (responses.filter("response_id < 500"), responses, responses):
        rollups.ResponseRollups(spark, tmp_path / "job", target).apply(
            batch, IdempotencyKey("stream", 0)
        )
    assert_same_rows(
        target.read(), run_sql(load_sql_definition("stream_rollup"), odd_dir)
    )


def test_running_job_ingests_new_files_and_compacts(spark, inbox, monkeypatch):
    monkeypatch.setattr(jobs, "BATCHES_PER_COMPACTION", 2)
    job = rollups.ResponseRollups(spark, inbox.parent / "job")
    query = job.start(
        stream_folder(spark, inbox, schemas.API_RESPONSES), timedelta(seconds=0.1)
    )
    body = '[{"ts": 5, "group_name": "a", "cnt": 2}]'
    try:
        for response_id in range(2):
            response = (response_id, 1, at("2025-01-01 00:00"), 0, 10, 200, 5, body)
            ParquetFolder(spark, inbox, schemas.API_RESPONSES).append(
                make_df(spark, [response], schemas.API_RESPONSES).coalesce(1)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(
        job.result().select("response_id", "cnt")
    ) == collect_multiset([(0, 2), (1, 2)])
    assert len(job.result().inputFiles()) == 1


def test_failed_batch_is_retried_up_to_restart_limit(spark, odd_dir, tmp_path):
    job = metrics.LatestValues(spark, tmp_path)
    start_query = partial(job.start, stream_table(spark, odd_dir, job.INPUT), None)
    with pytest.raises(StreamingQueryException), crash_at_commit(1):
        jobs.run_with_restarts(start_query, timedelta(0), restarts=0)
    with crash_at_commit(1):
        jobs.run_with_restarts(start_query, timedelta(0), restarts=1)
    assert_same_rows(
        job.result(), run_sql(load_sql_definition("stream_latest_values"), odd_dir)
    )


def test_missing_checkpoint_is_detected(spark, odd_dir, tmp_path):
    job = metrics.LatestValues(spark, tmp_path)
    job.apply(read_table(spark, odd_dir, job.INPUT), IdempotencyKey("stream", 5))
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        job.catch_up(stream_table(spark, odd_dir, job.INPUT))


def test_stream_table_reads_parquet_directory(spark, tmp_path):
    samples = make_df(
        spark, [(at("2025-01-01 00:00"), "h", "m", 1)] * 4, schemas.METRIC_SAMPLES
    )
    samples.write.parquet(str(tmp_path / "metric_samples.parquet"))
    stream = stream_table(spark, str(tmp_path), "metric_samples")
    assert (
        metrics.HourlyAggregates(spark, tmp_path / "job")
        .catch_up(stream)
        .first()
        .samples
        == 4
    )


def test_late_hour_updates_next_increment_without_rewriting_other_partitions(
    spark, tmp_path
):
    job = metrics.HourlyIncrements(spark, tmp_path, zone="UTC")

    def apply_batch(batch_id, values_by_month):
        rows = [
            (at(f"2025-{month}-01 10:00"), "h", "m", value)
            for month, value in values_by_month.items()
        ]
        job.apply(
            make_df(spark, rows, schemas.METRIC_SAMPLES),
            IdempotencyKey("stream", batch_id),
        )

    apply_batch(0, {"01": 1, "02": 10, "04": 1000, "05": 10000})
    unaffected_files = job.table.read_days(["2025-01-01", "2025-05-01"]).inputFiles()
    apply_batch(1, {"03": 100})

    assert (
        job.table.read_days(["2025-01-01", "2025-05-01"]).inputFiles()
        == unaffected_files
    )
    assert collect_multiset(
        job.result().select("hour_start", "increment")
    ) == collect_multiset(
        (parse_naive_datetime(f"2025-0{month}-01 10:00"), 9 * 10 ** (month - 2))
        for month in range(2, 6)
    )


def test_late_sample_merges_sessions_across_day_partitions(spark, tmp_path):
    job = metrics.HostSessions(spark, tmp_path, max_pause=timedelta(hours=10))

    def hour_ts(offset):
        return at("2025-01-01 00:00") + timedelta(hours=offset)

    def apply_batch(batch_id, hour_offsets):
        rows = [(hour_ts(offset), "h", "m", None) for offset in hour_offsets]
        job.apply(
            make_df(spark, rows, schemas.METRIC_SAMPLES),
            IdempotencyKey("stream", batch_id),
        )

    apply_batch(0, [20, *range(40, 200, 10), 500])
    unaffected_files = job.table.read_days(["2025-01-21"]).inputFiles()
    apply_batch(1, [30])

    assert (
        unaffected_files
        and job.table.read_days(["2025-01-21"]).inputFiles() == unaffected_files
    )
    sessions = [
        ("h", hour_ts(20), hour_ts(190), 18),
        ("h", hour_ts(500), hour_ts(500), 1),
    ]
    assert collect_multiset(job.result()) == collect_multiset(sessions)


def test_closed_periods_are_appended_once_and_late_facts_are_dropped(spark, inbox):
    def process_batch(batch_id, facts):
        pq.write_table(
            make_arrow_table(facts, schemas.FACTS), inbox / f"{batch_id}.parquet"
        )
        job_dir = inbox.parent / "job"
        lateness = timedelta(seconds=50)
        job = closing.ClosedPeriodRollups(
            spark, job_dir, 100, lateness, 1, believable_until=10**9
        )
        closed_periods = job.catch_up(stream_folder(spark, inbox, schemas.FACTS))
        return collect_multiset(
            closed_periods.selectExpr(
                "unix_seconds(from_ts)", "group_name", "cnt", "facts"
            )
        )

    invalid_ts_facts = [
        (None, "a", 1),
        (-1, "a", 1),
        (10**10 - 1, "a", 1),
        (INT64_MAX, "a", 1),
    ]
    assert process_batch(
        0, [(0, "a", 1), (99, None, None), (149, "a", 2), *invalid_ts_facts]
    ) == collect_multiset([])
    first_period = [(0, "a", 5, 2), (0, None, None, 1)]
    assert process_batch(1, [(50, "a", 4), (150, "a", INT64_MAX)]) == collect_multiset(
        first_period
    )
    assert process_batch(2, [(60, "a", 8), (250, "a", 16)]) == collect_multiset(
        [*first_period, (100, "a", None, 2)]
    )


@pytest.mark.parametrize(
    ("batch_bytes", "failing_commit"), [(None, 4), (1, 8), (1, 13)]
)
def test_closed_periods_are_unaffected_by_batching_or_outlier_timestamp(
    spark, inbox, batch_bytes, failing_commit
):
    # (arrival time, event times) for each file. The first event time is years in the future.
    files = [
        (1, [10**9, 10, 150, 160]),
        (2, [20, 170, 260, 270]),
        (2, [180]),
        (3, [190, 350, 360, None]),
    ]
    for file_index, (arrival_time, event_times) in enumerate(files):
        path = inbox / f"{file_index}.parquet"
        pq.write_table(
            make_arrow_table([(ts, "a", 1) for ts in event_times], schemas.FACTS), path
        )
        os.utime(path, (arrival_time, arrival_time))

    job = closing.ClosedPeriodRollups(
        spark, inbox.parent / "job", 100, timedelta(seconds=50), 3
    )
    stream = stream_folder(spark, inbox, schemas.FACTS, batch_bytes)
    with pytest.raises(StreamingQueryException, match="Crash"), crash_at_commit(
        failing_commit
    ):
        job.catch_up(stream)
    closed_periods = job.catch_up(stream).selectExpr("unix_seconds(from_ts)", "facts")
    assert collect_multiset(closed_periods) == collect_multiset(
        [(0, 1), (100, 4), (200, 2)]
    )
    assert collect_multiset(
        job.dropped.read().select("ts", "reason")
    ) == collect_multiset([(20, "late"), (190, "late"), (None, "undated")])


def test_per_file_watermarks_are_not_collected_to_driver(spark, tmp_path, monkeypatch):
    rng, facts, late_facts = Random(3), [], []
    for arrival_time in range(300):
        previous_times = sorted(ts for ts, *_ in facts)
        watermark = (
            (previous_times[-3] - 50) // 100 * 100 if len(previous_times) >= 3 else 0
        )
        event_times = [
            arrival_time * 20 + rng.randrange(400) for _ in range(rng.randint(1, 5))
        ]
        facts += [(ts, "a", arrival_time, arrival_time) for ts in event_times]
        late_facts += [(ts, arrival_time) for ts in event_times if ts < watermark]
    batch = make_df(spark, facts, f"{schemas.FACTS}, landed bigint")
    collected_row_counts = []
    original_collect = type(batch).collect

    def collect_spy(df):
        collected_row_counts.append(len(collected := original_collect(df)))
        return collected

    monkeypatch.setattr(type(batch), "collect", collect_spy)
    job = closing.ClosedPeriodRollups(spark, tmp_path, 100, timedelta(seconds=50), 3)
    job.apply(batch, IdempotencyKey("stream", 0))
    assert max(collected_row_counts) == 1
    assert late_facts and collect_multiset(
        job.dropped.read().select("ts", "cnt")
    ) == collect_multiset(late_facts)


@pytest.mark.parametrize(("length", "slide"), [(3600, 900), (1000, 300)])
def test_sliding_windows_are_exploded_after_shuffle_in_bounded_tasks(
    spark, configure, tmp_path, length, slide
):
    configure({"spark.tallytide.rowsPerTask": 200})
    facts = [(ts, f"g{ts % 3}", ts % 11) for ts in range(0, 90_000, 211)]
    job = rollups.SlidingRollups(spark, tmp_path, length, slide)
    for batch_id in range(2):
        job.apply(
            make_df(spark, facts, schemas.FACTS), IdempotencyKey("stream", batch_id)
        )
    counts_by_window = {}
    for ts, group, cnt in facts * 2:
        for start in range(ts // slide * slide, ts - length, -slide):
            counts_by_window.setdefault((start, start + length, group), []).append(cnt)

    windows = job.result()
    plan = windows._jdf.queryExecution().executedPlan().toString()
    post_shuffle_plan, _ = plan.split(" Exchange ")
    assert "Generate" in post_shuffle_plan and windows.rdd.getNumPartitions() > 8
    actual = windows.selectExpr(
        "bigint(from_ts)", "bigint(to_ts)", "group_name", "facts", "cnt"
    )
    assert collect_multiset(actual) == collect_multiset(
        (*window, len(counts), sum(counts))
        for window, counts in counts_by_window.items()
    )
