"""Explicit table schemas. The library never uses schema inference."""

SERIES_KEYS = ("group_name", "metric")
"""Key columns of a time series: host and metric."""

SLICE_KEYS = ("source_id", "from_ge", "to_lt")
"""Key columns of a polled slice: the source and the requested range in epoch seconds."""

METRIC_SAMPLES = "ts timestamp, group_name string, metric string, value bigint"

METRIC_UPLOADS = (
    "line_id bigint, received_at timestamp, ts_text string, "
    "group_name string, metric string, value bigint"
)

REJECTED_UPLOADS = f"{METRIC_UPLOADS}, reason string"

REPORT_REQUESTS = (
    "report_id bigint, report string, group_names array<string>, metric string, "
    "start_ts timestamp, end_ts timestamp, tz string, top_k int, pick string"
)

FACTS = "ts bigint, group_name string, cnt bigint"

FACT_ARRIVALS = f"arrival_id bigint, arrived_at timestamp, {FACTS}"

API_SOURCES = (
    "source_id bigint, source_name string, url string, from_ts bigint, to_ts bigint"
)

API_RESPONSES = (
    "response_id bigint, source_id bigint, fetched_at timestamp, from_ge bigint, to_lt bigint, "
    "http_status int, elapsed_ms int, body string"
)

ROLLUP_REQUESTS = (
    f"request_id bigint, data_in array<struct<{FACTS}>>, from_ts bigint, to_ts bigint"
)

STORED_ROLLUPS = "from_ts timestamp, to_ts timestamp, group_name string, cnt int"

REJECTED_ROLLUPS = (
    "from_ts bigint, to_ts bigint, group_name string, cnt bigint, reason string"
)

REQUIRED_COLUMNS = {
    METRIC_SAMPLES: ("ts", "group_name", "metric"),
    STORED_ROLLUPS: ("from_ts", "to_ts", "group_name", "cnt"),
}
"""Non-nullable columns per schema. Also applies to tables that add columns to these schemas."""
