"""Where the mix of plans drifts if subscribers keep switching as they have.

The archive is reduced to counts of moves between the known plans. Those fit into one row, whose
size is fixed by the price list, and the shares follow from it as a Markov chain. Plans are
numbered from 1, like the elements of an array.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from planlake.functions.pricing import KNOWN_PLANS
from planlake.operators.sequences import with_previous
from planlake.operators.updates import UPDATE_ORDER, select_update_columns

PROJECTED_STEPS = 24

# A subscription's first update counts as a move from this plan number.
_NO_PLAN = 0


def project_plan_mix(events: DataFrame, steps: int = PROJECTED_STEPS) -> DataFrame:
    """The share of each known plan now and after each of ``steps`` further updates."""

    def append_next(mixes: Column, _step: Column) -> Column:
        return array_append(mixes, _next_mix(element_at(mixes, -1)))

    chain = (
        _count_transitions(events)
        .withColumn("starts", _map_over_plans(_outgoing_transition_count))
        .withColumn(
            "chances",
            _map_over_plans(
                lambda a: _map_over_plans(lambda b: _transition_probability(a, b))
            ),
        )
        .withColumn("present", _map_over_plans(_current_share))
    )
    mixes = aggregate(array_repeat(lit(0), steps), array("present"), append_next)
    shares = map_from_arrays(lit(list(KNOWN_PLANS)), "mix")
    by_step = chain.select(posexplode(mixes).alias("round_no", "mix"))
    return by_step.select("round_no", explode(shares).alias("plan", "share"))


def _count_transitions(events: DataFrame) -> DataFrame:
    """One row with a map from each pair of plans to its ``moves``; no row if there are none."""
    known = events.filter(col("plan").isin(*KNOWN_PLANS))
    plan_no = array_position(lit(list(KNOWN_PLANS)), col("plan")).cast("int")
    updates = select_update_columns(known.withColumn("plan_no", plan_no), "plan_no")
    move = array(coalesce("previous.plan_no", lit(_NO_PLAN)), "plan_no").alias("move")
    counts = with_previous(updates, "uid", UPDATE_ORDER).groupBy(move).count()
    moves = map_from_entries(collect_list(struct("move", "count")))
    return counts.agg(moves.alias("moves")).filter(size("moves") > 0)


def _transition_count(source: Column, target: Column) -> Column:
    return coalesce(try_element_at("moves", array(source, target)), lit(0))


def _outgoing_transition_count(source: Column) -> Column:
    return _sum_over_plans(lambda target: _transition_count(source, target))


def _transition_probability(source: Column, target: Column) -> Column:
    """The share of a plan's moves that end at another. A plan without moves is never left."""
    observed = try_divide(
        _transition_count(source, target), element_at("starts", source)
    )
    return coalesce(observed, (source == target).cast("double"))


def _current_share(plan: Column) -> Column:
    """Whoever moved to a plan and did not move on from it is still there."""
    arrivals = _transition_count(lit(_NO_PLAN), plan) + _sum_over_plans(
        lambda other: _transition_count(other, plan)
    )
    return (arrivals - element_at("starts", plan)) / _outgoing_transition_count(
        lit(_NO_PLAN)
    )


def _next_mix(mix: Column) -> Column:
    def flow(source: Column, target: Column) -> Column:
        return element_at(mix, source) * element_at(
            element_at("chances", source), target
        )

    return _map_over_plans(
        lambda target: _sum_over_plans(lambda source: flow(source, target))
    )


def _map_over_plans(value: Callable[[Column], Column]) -> Column:
    return transform(sequence(lit(1), lit(len(KNOWN_PLANS))), value)


def _sum_over_plans(value: Callable[[Column], Column]) -> Column:
    return aggregate(_map_over_plans(value), lit(0.0), lambda total, term: total + term)
