"""Audits of landed poll responses: outcomes, coverage gaps, revisions and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    stack,
    when,
)

from tallytide.functions import payloads
from tallytide.functions.numbers import as_bigint, exact_sum, floor_div
from tallytide.functions.payloads import is_valid_response, is_json, is_success
from tallytide.functions.times import EPOCH_LIMIT, local_day
from tallytide.operators.constraints import check_rollup
from tallytide.operators.decoding import (
    explode_payloads,
    explode_records,
    parse_fact_records,
)
from tallytide.operators.filters import in_period, is_valid_epoch
from tallytide.operators.quantiles import exact_percentiles
from tallytide.operators.timeline import Timeline
from tallytide.plans.rollups import DAY_SECONDS
from tallytide.schemas import SLICE_KEYS
from tallytide.workspace import pin

_POLL_ORDER = ("fetched_at", "response_id")


def poll_outcomes(responses: DataFrame) -> DataFrame:
    """Return the rollup outcome of each response, with its row and group counts.

    The outcome is 'no_answer', 'http_error', 'bad_json', 'not_array', 'empty', 'rejected' (at
    least one group violates a table constraint) or 'written'. Only 'written' counts as a success.
    """
    parsed = responses.withColumn("records", when(is_success(), parse_fact_records()))
    failure = (
        when(col("http_status").isNull(), "no_answer")
        .when(~is_success(), "http_error")
        .when(
            col("records").isNull(), when(is_json(), "not_array").otherwise("bad_json")
        )
    )
    facts = explode_records(
        parsed.withColumn("failure", failure), "records", keep_empty=True
    )

    in_range = is_valid_epoch() & in_period("ts", col("from_ge"), col("to_lt"))
    groups = facts.groupBy(
        "response_id", "failure", in_range.alias("counted"), "group_name"
    ).agg(
        count("element_index").alias("elements"),
        exact_sum("cnt").alias("cnt"),
        F.min("ts").alias("from_ts"),
        F.max("ts").alias("to_ts"),
    )
    polls = check_rollup(groups).groupBy("response_id", "failure")
    polls = polls.agg(
        F.sum("elements").alias("rows_read"),
        count_if("counted").alias("groups_made"),
        count_if(col("counted") & col("reason").isNotNull()).alias("groups_rejected"),
    )
    outcome = coalesce(
        "failure",
        when(col("groups_made") == 0, "empty")
        .when(col("groups_rejected") > 0, "rejected")
        .otherwise("written"),
    )
    return polls.select(
        "response_id",
        outcome.alias("outcome"),
        (outcome == "written").alias("success"),
        "rows_read",
        "groups_made",
        "groups_rejected",
    )


def coverage_gaps(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ranges [gap_from, gap_to) of each source's period with no valid response."""
    # The source period adds 1 and each valid response subtracts 1, so only gaps have a positive sum.
    expected = _range_boundary_deltas(sources, "from_ts", "to_ts", lit(1))
    covered = _range_boundary_deltas(
        _with_success_flag(responses), "from_ge", "to_lt", -col("good").cast("int")
    )
    day = floor_div("at", DAY_SECONDS)
    timeline = Timeline.of(
        pin(expected.union(covered)), ["source_id"], ["at"], chunk=day
    )
    balances = timeline.per_instant(balance=F.sum("change")).running(F.sum, "balance")
    return balances.runs(col("balance") > 0).select(
        "source_id", col("first.at").alias("gap_from"), col("closed_at").alias("gap_to")
    )


def response_revisions(responses: DataFrame) -> DataFrame:
    """Return the group sums that changed between consecutive valid responses for the same slice.

    A null old_cnt indicates late-arriving facts, and a null new_cnt indicates deleted facts.
    """
    valid_polls = pin(
        _with_success_flag(responses).filter("good").select(*SLICE_KEYS, *_POLL_ORDER)
    )
    pairs = (
        Timeline.of(valid_polls, SLICE_KEYS, _POLL_ORDER)
        .with_previous("response_id", "previous_id")
        .rows()
    )
    exploded_pairs = pairs.filter(col("previous_id").isNotNull()).select(
        "response_id",
        "previous_id",
        "source_id",
        explode(array("previous_id", "response_id")).alias("answer_id"),
    )
    bodies = responses.select(col("response_id").alias("answer_id"), "body")
    facts = explode_payloads(bodies.join(exploded_pairs, "answer_id")).dropna(
        subset=["group_name", "cnt"]
    )

    is_new = col("answer_id") == col("response_id")
    sums = facts.groupBy("response_id", "previous_id", "source_id", "group_name").agg(
        exact_sum(when(~is_new, col("cnt"))).alias("old_cnt"),
        exact_sum(when(is_new, col("cnt"))).alias("new_cnt"),
    )
    changed = sums.filter(~col("old_cnt").eqNullSafe(col("new_cnt")))
    return changed.withColumns(
        {name: as_bigint(name) for name in ("old_cnt", "new_cnt")}
    )


def source_health(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Return poll counts by result and exact median and p95 latency per source and UTC day."""
    group_keys = ["source_id", "utc_day"]
    polls = responses.withColumn("utc_day", local_day("fetched_at", "UTC"))
    counts = polls.groupBy(*group_keys).agg(
        count("*").alias("polls"),
        count("http_status").alias("answers"),
        count_if(is_success()).alias("successes"),
        count_if(is_valid_response()).alias("good_polls"),
    )
    percentiles = {"median_ms": 50, "p95_ms": 95}
    latencies = exact_percentiles(polls, group_keys, "elapsed_ms", percentiles)
    daily_stats = counts.join(latencies, group_keys, "left").join(
        sources, "source_id", "left"
    )
    return daily_stats.select(
        "source_id",
        "source_name",
        "utc_day",
        "polls",
        (col("polls") - col("answers")).alias("no_answers"),
        (col("answers") - col("successes")).alias("http_errors"),
        (col("successes") - col("good_polls")).alias("bad_bodies"),
        "good_polls",
        *percentiles,
    )


def source_outages(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return each source's runs of consecutive failed polls and when the source recovered."""
    polls = Timeline.of(responses, ["source_id"], _POLL_ORDER).transform(
        _with_success_flag
    )
    timed_out = col("http_status").isNull().cast("bigint")
    runs = polls.runs(~col("good"), timeouts=(timed_out, F.sum))
    return runs.filter(col("length") >= min_failures).select(
        "source_id",
        col("first.response_id").alias("first_response_id"),
        col("first.fetched_at").alias("started_at"),
        col("last_at").alias("last_failed_at"),
        col("length").alias("failures"),
        "timeouts",
        col("closed_at").alias("recovered_at"),
    )


def payload_field_profile(responses: DataFrame) -> DataFrame:
    """Profile each source's payload fields and JSON types, with counts and first/last seen times."""
    fields = (
        responses.filter(is_success())
        .withColumn("element", explode(payloads.array_elements()))
        .filter(payloads.is_object("element"))
        .select("*", inline(payloads.object_entries("element")))
    )
    field_name = payloads.as_string("key").alias("field_name")
    json_type = payloads.json_type("value").alias("json_type")
    per_response = fields.groupBy(
        "source_id", "response_id", "fetched_at", field_name, json_type
    ).count()
    return per_response.groupBy("source_id", "field_name", "json_type").agg(
        F.sum("count").alias("objects"),
        count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def _with_success_flag(responses: DataFrame) -> DataFrame:
    """Replace the body column with a `good` flag indicating whether the response is valid."""
    # Exploding prevents the optimizer from re-parsing the body for every reference to the flag.
    return responses.withColumn("good", explode(array(is_valid_response()))).drop(
        "body"
    )


def _range_boundary_deltas(
    df: DataFrame, start_col: str, end_col: str, weight: Column
) -> DataFrame:
    """Emit a `change` of +weight at the start of each non-empty range and -weight at its end."""
    start = coalesce(start_col, lit(0))
    end = coalesce(end_col, lit(EPOCH_LIMIT))
    deltas = stack(lit(2), start, weight, end, -weight).alias("at", "change")
    return df.filter(start < end).select("source_id", deltas)
