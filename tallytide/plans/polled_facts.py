"""Merge repeated and overlapping polls into a single fact table.

For each source and second, the latest valid response covering it is the owner. To find it without a
range join, each response's range is split into aligned blocks with power-of-two lengths. Each block
keeps its latest response, and each range boundary looks up the containing block of each length.
The owner cannot change between boundaries, so a fact only needs the last boundary at or before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallytide.functions.numbers import floor_div
from tallytide.functions.times import EPOCH_LIMIT
from tallytide.operators.filters import filter_period
from tallytide.operators.joins import null_safe_join, hint_shuffle_join
from tallytide.operators.timeline import Timeline
from tallytide.plans.rollups import explode_valid_responses
from tallytide.schemas import FACTS
from tallytide.sources.tables import Table
from tallytide.workspace import pinned

POLLED_FACTS = f"source_id bigint, response_id bigint, element_index int, {FACTS}"

_BLOCK_KEYS = ["source_id", "level", "block"]
_CHUNK_SECONDS = 3600


def merge_polled_facts(responses: DataFrame, target: Table) -> None:
    """Overwrite `target` with the facts from the latest valid response covering each second.

    A newer response therefore deletes the facts it omits, but only within its own range. A null
    start defaults to 0 and a null end to `EPOCH_LIMIT`. Failed responses are ignored.
    """
    responses = responses.fillna({"from_ge": 0, "to_lt": EPOCH_LIMIT}).filter(
        "from_ge < to_lt"
    )
    version = struct("fetched_at", "response_id").alias("answer")
    decoded = explode_valid_responses(responses).select(
        *target.schema.names, "from_ge", "to_lt", version
    )
    with pinned(decoded) as records:
        ranges = records.filter(zeroifnull("element_index") == 0)
        with pinned(
            _resolve_range_owners(
                ranges.select("source_id", "from_ge", "to_lt", "answer")
            )
        ) as owners:
            facts = filter_period(records, col("from_ge"), col("to_lt"))
            facts = facts.select(*target.schema.names, lit(True).alias("is_fact"))
            events = facts.unionByName(owners, allowMissingColumns=True)
            timeline = Timeline.of(
                events, ["source_id"], ["ts"], floor_div("ts", _CHUNK_SECONDS)
            )
            facts_with_owner = timeline.look_up("is_fact", F.max, "owner")
            target.replace(
                facts_with_owner.filter(col("owner.response_id") == col("response_id"))
            )


def _resolve_range_owners(ranges: DataFrame) -> DataFrame:
    """Return the `owner` in effect from each range boundary `ts` that a response covers."""
    blocks = (
        _split_ranges_into_blocks(ranges)
        .groupBy(_BLOCK_KEYS)
        .agg(F.max("answer").alias("answer"))
    )
    bounds = ranges.select("source_id", explode(array("from_ge", "to_lt")).alias("ts"))
    levels = blocks.groupBy("source_id").agg(collect_set("level").alias("levels"))
    probes = null_safe_join(bounds.distinct(), levels, ["source_id"])
    probes = probes.select("source_id", "ts", explode("levels").alias("level"))
    probes = hint_shuffle_join(probes.withColumn("block", expr("ts >> level")))
    owner = struct("ts", F.max("answer")["response_id"].alias("response_id")).alias(
        "owner"
    )
    return (
        null_safe_join(probes, blocks, _BLOCK_KEYS)
        .groupBy("source_id", "ts")
        .agg(owner)
    )


def _split_ranges_into_blocks(ranges: DataFrame) -> DataFrame:
    """Emit each range's first and last full block per level, unless a larger block covers them."""
    first_block = expr(
        "(from_ge >> level) + int(from_ge != (from_ge >> level) << level)"
    )
    end_block = expr("to_lt >> level")
    unpaired = array(
        when(first_block % 2 != 0, first_block), when(end_block % 2 != 0, end_block - 1)
    )
    levels = ranges.withColumn("level", explode(sequence(lit(0), lit(63))))
    return levels.filter(first_block < end_block).withColumn(
        "block", explode(array_compact(unpaired))
    )
