"""Analysis and projection of installment payment delays."""

import numpy as np
from pyspark.sql import DataFrame

from duebook.functions.codes import gender_label
from duebook.functions.dates import age_in_years, days_delay
from duebook.functions.sql import aliased_columns, stack_rows
from duebook.records import DUE_DATE_WINDOW, installments
from duebook.runtime import checkpointed

DELAY_STATES = ("on_time", "late", "very_late", "unpaid")

_DELAY_STATE_EXPR = f"""CASE
    WHEN actual_premium_paid_dt IS NULL THEN 'unpaid'
    WHEN {days_delay()} <= 0 THEN 'on_time'
    WHEN {days_delay()} <= 30 THEN 'late'
    ELSE 'very_late' END"""


def find_late_streaks(records: DataFrame, min_length: int = 3) -> DataFrame:
    """Return each holding's streaks of at least ``min_length`` consecutive late installments.

    An on-time or unpaid installment ends a streak; a gap between due dates does not.
    """
    measures = aliased_columns(
        first_due="min(next_premium_dt)",
        last_due="max(next_premium_dt)",
        installments="count(*)",
        total_delay_days="sum(delay)",
        max_delay_days="max(delay)",
    )
    return (
        installments(records, [f"{days_delay()} AS delay"])
        .selectExpr("*", f"sum(IF(delay > 0, 0, 1)) {DUE_DATE_WINDOW} AS breaks_so_far")
        .filter("delay > 0")
        .groupBy("customer_id", "policy_id", "breaks_so_far")
        .agg(*measures)
        .filter(f"installments >= {min_length}")
        .drop("breaks_so_far")
    )


def summarize_delays_by_age(records: DataFrame) -> DataFrame:
    """Summarize delays of paid installments by gender and ten-year age band at policy start.

    The median is exact: Spark keeps a count per distinct delay, and delays are whole days.
    """
    paid_df = installments(
        records.filter("actual_premium_paid_dt IS NOT NULL"),
        [f"{age_in_years()} AS age", "gender", f"{days_delay()} AS delay"],
    )
    group_cols = aliased_columns(
        age_band="IF(age >= 0, age - age % 10, NULL)",
        gender=gender_label("gender", "'Other'"),
    )
    measures = aliased_columns(
        payments="count(*)",
        late_share="count_if(delay > 0) / count(*)",
        avg_delay_days="avg(delay)",
        median_delay_days="median(delay)",
    )
    return paid_df.groupBy(*group_cols).agg(*measures)


def project_delay_states(records: DataFrame, steps: int = 12) -> DataFrame:
    """Project how many of each region's holdings will be in each of the ``DELAY_STATES``.

    The states form a Markov chain, with transition probabilities estimated from consecutive
    installments. Only the 4 x 4 transition counts are collected to the driver. A state with no
    observed outgoing transitions is treated as absorbing.
    """
    transitions_df = checkpointed(
        installments(records, ["feed_region", f"{_DELAY_STATE_EXPR} AS state"])
        .selectExpr(
            "feed_region", "state", f"lead(state) {DUE_DATE_WINDOW} AS next_state"
        )
        .groupBy("feed_region", "state", "next_state")
        .agg(*aliased_columns(seen="count(*)"))
    )
    transition_matrix = _build_transition_matrix(transitions_df)

    projections = []
    for step in range(steps + 1):
        n_step_matrix = np.linalg.matrix_power(transition_matrix, step)
        for to_state, probs in zip(DELAY_STATES, n_step_matrix.T.tolist()):
            terms = (
                f"{from_state} * {prob!r}D"
                for from_state, prob in zip(DELAY_STATES, probs)
            )
            projections.append(f"{step}, '{to_state}', {' + '.join(terms)}")

    state_count_exprs = {
        state: f"sum(IF(state = '{state}', seen, 0))" for state in DELAY_STATES
    }
    return (
        transitions_df.filter("next_state IS NULL")
        .groupBy("feed_region")
        .agg(*aliased_columns(**state_count_exprs))
        .selectExpr(
            "feed_region",
            f"{stack_rows(projections)} AS (step, state, expected_holdings)",
        )
    )


def _build_transition_matrix(transitions: DataFrame) -> np.ndarray:
    counts = np.zeros((len(DELAY_STATES), len(DELAY_STATES)))
    for state, next_state, count in (
        transitions.dropna().groupBy("state", "next_state").sum().collect()
    ):
        counts[DELAY_STATES.index(state), DELAY_STATES.index(next_state)] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)
