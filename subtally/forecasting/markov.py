"""Markov chain model of customer tier transitions, with 'inactive' as an additional state.

Spark aggregates the transitions across all customer-months into one row per pair of states. The plan
catalog bounds the result size, so the chain is then computed from that matrix on the driver.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from subtally.functions.dates import AS_OF
from subtally.operators.frames import collect_summary, create_small_df

MAX_STATES = 500


@dataclass(frozen=True)
class TierChain:
    """Customer-months, mean MRR and current customers per state. `chances` is the monthly transition matrix."""

    states: list[str]
    customer_months: np.ndarray
    mean_mrr: np.ndarray
    current_customers: np.ndarray
    chances: np.ndarray


def fit_chain(customer_months: DataFrame, as_of: date = AS_OF) -> TierChain:
    """Estimate the chain from consecutive months. States with no observed outgoing transitions are absorbing."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_month")
    transitions = collect_summary(
        customer_months.withColumn("came_from", lag("state").over(customer_window))
        .groupBy("came_from", "state")
        .agg(
            count("*").alias("months"),
            F.sum("mrr").alias("mrr"),
            count_if(col("snapshot_month") == as_of.replace(day=1)).alias("current"),
        ),
        MAX_STATES**2,
    )
    states = sorted({row.state for row in transitions})

    def sum_by_state(column: str, dtype: type) -> np.ndarray:
        return np.array(
            [
                sum(row[column] for row in transitions if row.state == state)
                for state in states
            ],
            dtype,
        )

    transition_counts = np.zeros((len(states), len(states)))
    for row in transitions:
        if row.came_from is not None:
            transition_counts[states.index(row.came_from), states.index(row.state)] = (
                row.months
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    months = sum_by_state("months", int)
    probabilities = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    return TierChain(
        states,
        months,
        sum_by_state("mrr", float) / months,
        sum_by_state("current", int),
        probabilities,
    )


def tier_mix_projection(
    customer_months: DataFrame, horizon_months: int = 36, as_of: date = AS_OF
) -> DataFrame:
    """Project the expected customer count and MRR by state and month, assuming no new signups."""
    chain = fit_chain(customer_months, as_of)
    rows = []
    tier_mix = chain.current_customers.astype(float)
    for months_ahead in range(horizon_months + 1):
        rows += zip(
            chain.states,
            [months_ahead] * len(tier_mix),
            tier_mix,
            tier_mix * chain.mean_mrr,
            strict=True,
        )
        tier_mix = tier_mix @ chain.chances
    schema = (
        "state string, months_ahead int, expected_customers double, expected_mrr double"
    )
    return create_small_df(customer_months.sparkSession, rows, schema)


def expected_value_by_tier(
    customer_months: DataFrame, discount_factor: float = 0.99, as_of: date = AS_OF
) -> DataFrame:
    """Compute the expected discounted lifetime MRR for each state, per customer and across its current customers."""
    chain = fit_chain(customer_months, as_of)
    ltv = np.linalg.solve(
        np.eye(len(chain.states)) - discount_factor * chain.chances, chain.mean_mrr
    )
    num_customers = chain.current_customers
    return create_small_df(
        customer_months.sparkSession,
        zip(
            chain.states,
            chain.customer_months,
            chain.mean_mrr,
            ltv,
            num_customers,
            num_customers * ltv,
            strict=True,
        ),
        "state string, customer_months bigint, mean_mrr double, expected_value double, "
        "current_customers bigint, portfolio_value double",
    )
