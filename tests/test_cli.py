import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallytide import schemas
from tallytide.cli import main
from tallytide.queries.definitions import load_sql_definition
from tests.comparing import run_sql
from tests.rows import make_arrow_table
from tests.test_reports import EXAMPLE_ROWS

PEAK_HOUR_RANGE = ["2025-01-01 10:00+03", "2025-01-01 11:00+03"]


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its exit code and stdout."""

    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*map(str, args), *flags]), capsys.readouterr().out

    return run_command


@pytest.fixture
def metrics(spark, tmp_path):
    pq.write_table(
        make_arrow_table(EXAMPLE_ROWS, schemas.METRIC_SAMPLES),
        tmp_path / "metrics.parquet",
    )
    return tmp_path / "metrics.parquet"


@pytest.mark.parametrize(
    ("words", "rows"),
    [
        (
            [
                "top-values",
                "-k",
                2,
                "--start",
                PEAK_HOUR_RANGE[0],
                "--end",
                PEAK_HOUR_RANGE[1],
            ],
            6,
        ),
        (["hourly-sum", *PEAK_HOUR_RANGE, "--groups", "host-2"], 4),
        (["hourly-increment", "host-2", "ram", "--pick", "max"], 2),
        (["daily-min-max", "--group", "host-1", "--zone", "UTC"], 3),
    ],
)
def test_report_commands_write_expected_row_counts(run, metrics, tmp_path, words, rows):
    assert run(*words, metrics=metrics, output=tmp_path / "out") == (0, "")
    assert pq.read_table(tmp_path / "out").num_rows == rows


def test_invalid_arguments_fail(run, metrics, tmp_path):
    with pytest.raises(SystemExit):
        run("top-values", metrics=metrics, start="2025-01-01 10:00")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("top-values", metrics=f"versioned:{tmp_path / 'mistyped'}")


def test_publish_prints_control_totals(run, metrics, tmp_path):
    _, stdout = run(
        "publish", "2025-01-01", metrics=metrics, folder=tmp_path / "reports"
    )
    assert "|hourly_sum|host-2|48|11290|" in stdout.replace(" ", "")


def test_query_command_runs_predefined_query(run, odd_dir):
    assert "hub-amber" in run("query", "daily_min_max", data=odd_dir)[1]


def test_rollup_reports_counts_and_fails_when_no_rows_are_written(run, tmp_path):
    (tmp_path / "facts.json").write_text(
        '[{"ts": 5, "group_name": "a", "cnt": 2}, {"ts": 6}]'
    )
    table_paths = {"target": tmp_path / "table", "refusals": tmp_path / "refusals"}

    exit_code, stdout = run("rollup-json", tmp_path / "facts.json", **table_paths)
    assert exit_code == 0
    assert json.loads(stdout) == {
        "facts_read": 2,
        "groups_made": 2,
        "rows_refused": 1,
        "rows_written": 1,
        "outcome": "written",
        "success": True,
    }
    assert run("rollup-json", tmp_path / "facts.json", from_ts=7, **table_paths)[0] == 1
    with pytest.raises(Exception, match="no usable answer"):
        run("rollup-api", "nowhere", to_ts=10, **table_paths)
    assert pq.read_table(tmp_path / "table").num_rows == 1


def test_batch_and_streaming_rollups_process_landed_responses(run, odd_dir, tmp_path):
    responses_path = f"{odd_dir}/api_responses.parquet"
    target_path = tmp_path / "table"
    _, stdout = run(
        "rollup",
        sources=f"{odd_dir}/api_sources.parquet",
        responses=responses_path,
        target=target_path,
        refusals=tmp_path / "refusals",
    )
    batch_row_count = json.loads(stdout)["rows_written"]
    assert pq.read_table(target_path).num_rows == batch_row_count > 0

    flags = "--once", "--no-response-id"
    run(
        "stream-rollup",
        f"{responses_path}*",
        *flags,
        folder=tmp_path / "job",
        target=target_path,
    )
    stream_row_count = run_sql(load_sql_definition("stream_rollup"), odd_dir).num_rows
    assert pq.read_table(target_path).num_rows == batch_row_count + stream_row_count


def test_backfill_rerun_is_noop(run, odd_dir, tmp_path):
    options = dict(
        facts=f"{odd_dir}/source_facts.parquet", folder=tmp_path, before="2025-08-01"
    )
    assert [
        json.loads(run("backfill", **options)[1])["days_done"] for _ in range(2)
    ] == [2, 0]


def test_reload_then_upsert(run, odd_dir, tmp_path):
    options = {
        "lines": f"{odd_dir}/metric_uploads.parquet",
        "refusals": tmp_path / "quarantine",
    }
    reload_result = run(
        "reload-metrics", target=f"versioned:{tmp_path / 'table'}", **options
    )
    assert run("upsert-metrics", folder=tmp_path / "table", **options) == reload_result
    rejected_count = pq.read_table(tmp_path / "quarantine").num_rows
    assert json.loads(reload_result[1]) == {
        "lines_read": 400,
        "lines_refused": rejected_count,
    }
