"""First-come, first-served allocation of fixed-size lots to claims.

Order matters only at the turns where a lot is exhausted. Between those, every claim is filled from
its first non-empty lot, so claims on the same range of lots can be aggregated into one *pool*. Each
iteration allocates to the pools, then splits those whose turn range includes the exhaustion of one
of their lots. Once only single claims fall on such turns, every claim's allocation can be computed.

An iteration splits at most one pool per lot range and lot, so the number of pools in a queue
depends on its lots, not on its claim count. The claims themselves are only aggregated and joined;
no single task processes a whole queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    forall,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.ordering import sum_before
from specimenflow.storage.scratch import materialize

_PIECES_PER_SPLIT = 64
_POOL = ("queue", "lots", "pool")


def allocate_in_order(claims: DataFrame) -> DataFrame:
    """Allocate to each queue's claims by ascending ``turn``, consuming a claim's lots in order.

    ``claims`` has ``queue``, ``turn``, ``wanted`` and ``lots``. A lot is a struct describing
    ``size`` consecutive units from ``start``, and belongs to one queue. A claim lists a short,
    contiguous range of its queue's lots. The result has one row per claim and lot it draws from:
    ``queue``, ``turn``, ``first_unit``, ``taken`` and ``taken_before`` (units from earlier lots).
    """
    lots_expr = "sort_array(arrays_zip(lots.start, lots.size)) AS lots"
    numeric_cols = (col(name).cast("bigint") for name in ("turn", "wanted"))
    claims = materialize(claims.select("queue", *numeric_cols, expr(lots_expr)))
    pooled_claims = claims.withColumn("pool", lit(None).cast("bigint"))
    while True:
        pools = materialize(
            pooled_claims.groupBy(*_POOL).agg(
                F.min("turn").alias("turn"),
                F.max("turn").alias("last_turn"),
                F.sum("wanted").alias("wanted"),
            )
        )
        exhausted_lots = materialize(_lot_ends(pools))
        pools_to_split = materialize(_find_pools_to_split(pools, exhausted_lots))
        if pools_to_split.isEmpty():
            break
        pool_expr = "IF(width IS NULL, pool, greatest(first_turn, turn - pmod(turn, width))) AS pool"
        pooled_claims = materialize(
            join_group_summary(pooled_claims, pools_to_split, _POOL).selectExpr(
                *claims.columns, pool_expr
            )
        )

    allocations = sum_before(
        _compute_allocations(claims, pools, exhausted_lots),
        "ahead",
        col("taken"),
        ["start"],
        ["turn"],
    )
    first_unit = expr("start + ahead AS first_unit")
    return allocations.select("queue", "turn", first_unit, "taken", "taken_before")


def _lot_ends(pools: DataFrame) -> DataFrame:
    """Return one row per exhausted lot, identified by its ``start``.

    ``ran_out`` is the turn that exhausted the lot, and ``rest`` is the quantity left for that turn.
    """
    null_bigint = lit(None).cast("bigint")

    def make_state(
        left: Column, ran_out: Column = null_bigint, rest: Column = null_bigint
    ) -> Column:
        return struct(left.alias("left"), ran_out.alias("ran_out"), rest.alias("rest"))

    def allocate_to_pool(states: Column, pool: Column) -> Column:
        start_pos = array_position(col("starts"), pool["start"]).cast("int")
        pool_states = F.slice(states, start_pos, pool["count"])

        def update_lot(lot: Column, index: Column) -> Column:
            demand = greatest(
                pool["wanted"] - _array_sum(F.slice(pool_states["left"], 1, index)),
                lit(0),
            )
            when_exhausted = when(
                demand >= lot["left"], make_state(lit(0), pool["turn"], lot["left"])
            )
            new_state = when_exhausted.otherwise(make_state(lot["left"] - demand))
            return when(lot["left"] == 0, lot).otherwise(new_state)

        trailing_states = F.slice(states, start_pos + pool["count"], F.size(states))
        return concat(
            F.slice(states, 1, start_pos - 1),
            transform(pool_states, update_lot),
            trailing_states,
        )

    pool = expr("struct(turn, wanted, lots[0].start AS start, size(lots) AS count)")
    initial_states = transform(
        "lots.size", lambda size: make_state(size.cast("bigint"))
    )
    return (
        pools.groupBy("queue")
        .agg(
            sort_array(collect_list(pool)).alias("pools"),
            sort_array(array_distinct(flatten(collect_set("lots")))).alias("lots"),
        )
        .withColumn("starts", col("lots.start"))
        .select(
            inline(
                arrays_zip(
                    "starts",
                    aggregate("pools", initial_states, allocate_to_pool).alias("state"),
                )
            )
        )
        .filter("state.left = 0")
        .selectExpr("starts AS start", "state.ran_out", "state.rest")
    )


def _find_pools_to_split(pools: DataFrame, exhausted_lots: DataFrame) -> DataFrame:
    """Return the pools with a lot exhausted within their turn range, and their split ``width``."""
    pool_lots = pools.filter("turn < last_turn").withColumn(
        "start", explode("lots.start")
    )
    width = f"last_turn DIV {_PIECES_PER_SPLIT} - turn DIV {_PIECES_PER_SPLIT}"
    return (
        pool_lots.join(exhausted_lots, "start")
        .filter("ran_out BETWEEN turn AND last_turn")
        .selectExpr(*_POOL, "turn AS first_turn", f"greatest({width}, 1) AS width")
        .distinct()
    )


def _compute_allocations(
    claims: DataFrame, pools: DataFrame, exhausted_lots: DataFrame
) -> DataFrame:
    """Compute the quantity allocated to each claim from each of its lots.

    A claim takes the remainder of every lot exhausted on its turn, then fills any outstanding
    demand from the first lot that still has units.
    """
    lot_ranges = (
        pools.select("lots")
        .distinct()
        .withColumn("start", explode("lots.start"))
        .join(exhausted_lots, "start", "left")
        .groupBy("lots")
        .agg(sort_array(collect_list(struct("start", "ran_out", "rest"))).alias("ends"))
    )
    available_lots = F.filter(
        "ends", lambda lot: ~(lot["ran_out"] < col("turn")).eqNullSafe(True)
    )
    preceding_lots = F.slice("offered", 1, col("place"))
    return (
        join_group_summary(claims, lot_ranges, ["lots"], "inner")
        .withColumn("offered", available_lots)
        .select("*", posexplode("offered").alias("place", "lot"))
        .filter(
            forall(preceding_lots, lambda lot: lot["ran_out"].eqNullSafe(col("turn")))
        )
        .withColumn("taken_before", _array_sum(preceding_lots["rest"]))
        .withColumn(
            "taken", expr("IF(lot.ran_out <=> turn, lot.rest, wanted - taken_before)")
        )
        .filter("taken > 0")
        .select("queue", "turn", "lot.start", "taken", "taken_before")
    )


def _array_sum(amounts: Column) -> Column:
    return aggregate(amounts, lit(0).cast("bigint"), lambda acc, x: acc + x)
