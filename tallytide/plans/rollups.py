"""Aggregate facts into per-group rollups.

A rollup has group_name, cnt, from_ts and to_ts, with the bounds in epoch seconds. `cnt` is an
exact sum that may exceed 64 bits; `check_rollup` and `with_bigint_count` cast it to bigint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    rank,
    when,
)

from tallytide.functions.columns import ColumnOrName
from tallytide.functions.numbers import as_bigint, exact_sum, floor_div, floor_to
from tallytide.functions.payloads import is_success
from tallytide.functions.times import from_epoch
from tallytide.operators.decoding import (
    explode_payloads,
    explode_records,
    parse_fact_records,
)
from tallytide.operators.filters import Bound, filter_dated_facts, filter_period
from tallytide.schemas import SLICE_KEYS

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def group_sums(facts: DataFrame, extra_keys: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Sum facts by group and `extra_keys`, with min/max timestamps and a `facts` row count."""
    return facts.groupBy(*extra_keys, "group_name").agg(
        exact_sum("cnt").alias("cnt"),
        F.min("ts").alias("from_ts"),
        F.max("ts").alias("to_ts"),
        count("*").alias("facts"),
    )


def rollup_observed(
    facts: DataFrame,
    from_ts: Bound = None,
    to_ts: Bound = None,
    extra_keys: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Sum facts in [from_ts, to_ts) by group, using the observed min/max timestamps as bounds.

    `extra_keys` adds grouping keys, such as the source. Both output bounds are inclusive.
    """
    return group_sums(filter_period(facts, from_ts, to_ts), extra_keys).drop("facts")


def rollup_period(facts: DataFrame, from_ts: int, to_ts: int) -> DataFrame:
    """Sum facts in [from_ts, to_ts) by group, using the requested range as the output bounds."""
    sums = rollup_observed(facts, from_ts, to_ts)
    bounds = {"from_ts": from_ts, "to_ts": to_ts}
    return sums.withColumns(
        {name: lit(ts).cast("bigint") for name, ts in bounds.items()}
    )


def rollup_batches(requests: DataFrame) -> DataFrame:
    """Apply `rollup_observed` to each request's batch of facts over that request's period."""
    facts = requests.select("request_id", "from_ts", "to_ts", inline("data_in"))
    return rollup_observed(facts, col("from_ts"), col("to_ts"), ["request_id"])


def observed_per_period(facts: DataFrame, seconds: int) -> DataFrame:
    """Sum facts by group and epoch-aligned period of `seconds`, with observed time bounds.

    No rows are dropped: facts with a null timestamp produce a rollup with null bounds.
    """
    return group_sums(facts, [floor_div("ts", seconds).alias("period")]).drop(
        "period", "facts"
    )


def rollup_per_period(facts: DataFrame, seconds: int) -> DataFrame:
    """Sum facts by group and period of `seconds`, with period bounds and a `facts` row count."""
    start = col("start")
    sums = group_sums(
        filter_dated_facts(facts), [floor_to("ts", seconds).alias("start")]
    )
    return sums.withColumns({"from_ts": start, "to_ts": start + seconds}).drop("start")


def rollup_responses(responses: DataFrame) -> DataFrame:
    """Apply `rollup_observed` to each successful response over its requested time slice."""
    facts = filter_dated_facts(explode_payloads(responses.filter(is_success())))
    return rollup_observed(facts, col("from_ge"), col("to_lt"), ["response_id"])


def explode_valid_responses(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per element.

    An empty response produces one row with a null element_index.
    """
    # Explode a zero- or one-element array so the optimizer cannot repeat the parse in a filter.
    parsed = explode(array_compact(array(parse_fact_records())))
    valid_responses = (
        responses.filter(is_success()).withColumn("records", parsed).drop("body")
    )
    return explode_records(valid_responses, "records", keep_empty=True).drop("records")


def sum_response_facts(responses: DataFrame, predicate: Column) -> DataFrame:
    """Sum the facts matching `predicate` for each valid response and group.

    A response's non-matching facts, or an empty response, produce one row not flagged `wanted`.
    Facts are pre-aggregated in the task that decodes them, so only the sums are shuffled.
    """
    keys = [
        predicate.alias("wanted"),
        when(predicate, col("group_name")).alias("group_name"),
    ]
    return (
        explode_valid_responses(responses)
        .groupBy(*SLICE_KEYS, "response_id", "fetched_at", *keys)
        .agg(
            exact_sum("cnt").alias("cnt"),
            F.min("ts").alias("from_ts"),
            F.max("ts").alias("to_ts"),
            count("element_index").alias("facts"),
        )
    )


def filter_latest_responses(df: DataFrame) -> DataFrame:
    """Keep the rows of each slice's latest response by fetched_at, breaking ties by response_id.

    Each task shuffles only its latest response per slice, however often that slice was polled.
    """
    latest_first = Window.partitionBy(*SLICE_KEYS).orderBy(
        desc("fetched_at"), desc("response_id")
    )
    ranked = df.withColumn("_recency", rank().over(latest_first))
    return ranked.filter(col("_recency") == 1).drop("_recency")


def with_bigint_count(rollups: DataFrame) -> DataFrame:
    """Cast `cnt` to bigint, yielding null on overflow."""
    return rollups.withColumn("cnt", as_bigint("cnt"))


def with_timestamp_bounds(rollups: DataFrame) -> DataFrame:
    """Convert the bounds from epoch seconds to timestamps to match the table schema."""
    return rollups.withColumns(
        {name: from_epoch(name) for name in ("from_ts", "to_ts")}
    )
