"""Single-pass estimates from mergeable sketches, with shuffle size independent of key cardinality."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    kll_sketch_merge_bigint,
    lit,
    reduce,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from tallytide.functions.times import DEFAULT_TIMEZONE, from_epoch, local_day
from tallytide.operators.filters import filter_dated_facts, filter_non_null_samples

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_FREQUENCY_SHARDS = 256


def active_groups(
    facts: DataFrame, zone: str = DEFAULT_TIMEZONE, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct group counts per local day and trailing week using HyperLogLog.

    The standard error is under 1% at the default precision. Weekly counts merge the daily sketches.
    """
    named_facts = filter_dated_facts(facts).filter(col("group_name").isNotNull())
    daily_sketches = named_facts.groupBy(local_day(from_epoch("ts"), zone)).agg(
        count("*").alias("facts"),
        # Hash names first because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("group_name"), precision_bits).alias("sketch"),
    )
    offset = col("offset")
    exploded = daily_sketches.withColumn("offset", explode(sequence(lit(0), lit(6))))
    estimates = exploded.groupBy(date_add("local_day", offset).alias("local_day")).agg(
        F.max(when(offset == 0, col("facts"))).alias("facts"),
        F.max(when(offset == 0, hll_sketch_estimate("sketch"))).alias("day_groups"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("week_groups"),
    )
    return estimates.filter(col("facts").isNotNull())


def fleet_percentiles(
    samples: DataFrame, zone: str = DEFAULT_TIMEZONE, sketch_size: int = 8192
) -> DataFrame:
    """Estimate each metric's p50, p95 and p99 across all hosts, per local day and over all time.

    All-time rows have a null `local_day`. KLL sketches store 64-bit values losslessly, so each
    estimate is an observed value. At the default size the rank error is typically under 0.04%.
    """
    daily = filter_non_null_samples(samples).groupBy("metric", local_day("ts", zone))
    daily = daily.agg(kll_sketch_agg_bigint("value", sketch_size).alias("sketch"))

    # Safe to collect: each metric has one bounded-size sketch per calendar day.
    sketches = collect_list("sketch")
    merged = reduce(
        F.slice(sketches, 2, size(sketches)), sketches[0], kll_sketch_merge_bigint
    )
    all_time = daily.groupBy("metric").agg(merged.alias("sketch"))

    quantiles = kll_sketch_get_quantile_bigint("sketch", lit(list(_QUANTILES.values())))
    return daily.unionByName(all_time, allowMissingColumns=True).select(
        "metric",
        "local_day",
        kll_sketch_get_n_bigint("sketch").alias("samples"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def approx_heavy_hitters(facts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find groups with at least `min_share` of the named facts, using a frequent-items sketch.

    The result includes every such group and none with less than half that share. The error in each
    count is below `min_share / 8` of the total fact count.
    """
    threshold = 0.75 * min_share
    # The sketch's count error is at most 3.5 / map_size of all rows, and its load factor is 3/4.
    map_size = 2 ** ceil(log2(3.5 * 8 / min_share))
    max_items = lit(map_size * 3 // 4)
    # Merge the per-task sketches in two stages so that no single task receives them all.
    named_facts = facts.filter(col("group_name").isNotNull())
    sharded = named_facts.withColumn("shard", spark_partition_id() % _FREQUENCY_SHARDS)
    shard_sketches = sharded.groupBy("shard").agg(
        count("*").alias("facts"),
        call_function("approx_top_k_accumulate", col("group_name"), max_items).alias(
            "sketch"
        ),
    )
    global_sketch = shard_sketches.groupBy(lit(True)).agg(
        F.sum("facts").alias("all_facts"),
        call_function("approx_top_k_combine", col("sketch"), max_items).alias("sketch"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / min_share))
    )
    candidates = global_sketch.select(
        inline(top_items).alias("group_name", "estimated_facts"), "all_facts"
    )
    return candidates.filter(col("estimated_facts") >= col("all_facts") * threshold)
