"""Customer base projection from weekly state transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
    trunc,
    try_divide,
)

from tallyhouse.plans.facts import get_dated_facts, last_day

# A customer's weekly state, by their fact row count that week: zero, one, or more.
STATES = ("idle", "new", "returning")


def project_states(f_sales: DataFrame, weeks: int = 12) -> DataFrame:
    """Project the expected number of idle, new and returning customers for each coming week.

    Uses a Markov chain with transition probabilities estimated from all past weekly transitions.
    A state with no observed transitions, even to itself, is treated as absorbing.
    """
    states = range(len(STATES))
    # A single row with the latest week's customer count per state and the transition matrix.
    chain = _count_state_transitions(f_sales).agg(
        array(
            *(_sum_weeks_where(f"state = {i} AND next IS NULL") for i in states)
        ).alias("latest"),
        array(
            *(array(*(_transition_rate(i, j) for j in states)) for i in states)
        ).alias("rates"),
    )

    def apply_transition(counts: Column, _: Column) -> Column:
        return array(
            *(sum(counts[i] * col("rates")[i][j] for i in states) for j in states)
        )

    steps = array_repeat(lit(1), col("weeks_ahead"))
    expected_counts = aggregate(
        steps, col("latest").cast("array<double>"), apply_transition
    )
    counts_by_state = map_from_arrays(lit(list(STATES)), expected_counts)
    return (
        chain.filter("latest[0] IS NOT NULL")
        .withColumn("weeks_ahead", expr(f"explode(sequence(0, {weeks}))"))
        .select(
            "weeks_ahead", explode(counts_by_state).alias("state", "expected_customers")
        )
    )


def _sum_weeks_where(condition: str) -> Column:
    return expr(f"sum(if({condition}, weeks, 0))")


def _transition_rate(state: int, next_state: int) -> Column:
    transition_count = _sum_weeks_where(f"state = {state} AND next = {next_state}")
    total_count = _sum_weeks_where(f"state = {state} AND next IS NOT NULL")
    return coalesce(
        try_divide(transition_count, total_count), lit(float(state == next_state))
    )


def _count_state_transitions(f_sales: DataFrame) -> DataFrame:
    """Count customer-weeks by ``state`` and ``next`` state, which is null in the last week.

    Idle weeks are counted from the gaps between active weeks rather than expanded to a row each.
    """
    facts = get_dated_facts(f_sales)
    customer_window = Window.partitionBy("customer_id").orderBy("week")
    week_after_last = trunc(last_day(facts), "week") + 7
    next_active_week = coalesce("next_week", week_after_last)
    return (
        facts.groupBy("customer_id", trunc("order_date", "week").alias("week"))
        .agg(expr("int(least(count(*), 2)) AS state"))
        .withColumn("next", lead("state").over(customer_window))
        .withColumn("next_week", lead("week").over(customer_window))
        .withColumn("idle", (datediff(next_active_week, "week") / 7).cast("int") - 1)
        # Emit three rows: the active week, all but the last idle week, and the last idle week.
        .selectExpr("""stack(3,
                state, if(idle = 0, next, 0), 1,
                0,     0,                     greatest(idle - 1, 0),
                0,     next,                  least(idle, 1)
            ) AS (state, next, weeks)""")
    )
