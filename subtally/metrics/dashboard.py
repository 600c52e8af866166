"""Read-only dashboard queries over the stored marts.

Two mistakes inflate dashboard metrics: joining marts of different grain, which causes fan-out, and summing
balances over time. Here every mart is aggregated separately before its measures are combined, and a
balance is always taken from the period's last month.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from subtally.functions.money import TOTAL_TYPE, coalesce_zero, safe_divide, sum_amount
from subtally.functions.text import coalesce_unknown
from subtally.models.intermediate import is_event_type
from subtally.models.marts import with_ending_mrr
from subtally.models.staging import has_status
from subtally.operators.frames import union_all
from subtally.operators.joins import (
    can_broadcast,
    join_catalogue,
    join_dimension,
    split_by_keys,
)

CUSTOMER_FILTERS = frozenset(
    {
        "acquisition_channel",
        "country",
        "company_size",
        "cohort_month",
        "initial_tier",
        "is_currently_active",
    }
)
PAYMENT_FILTERS = frozenset({"currency", "status"})
PLAN_FILTERS = frozenset({"tier"})
GRAINS = ("month", "quarter", "year")

# Keep Bloom filters small: a dashboard page holds one for each of its filters at the same time.
BLOOM_FILTER_WORDS = 1 << 19

# Measures that can be summed over time, and their data types.
_ADDITIVE_MEASURES = {
    "net_mrr_change": TOTAL_TYPE,
    "churned_mrr": TOTAL_TYPE,
    "payments": "bigint",
    "successes": "bigint",
    "collected_cash": TOTAL_TYPE,
    "new_customers": "bigint",
    "cohort_ltv": TOTAL_TYPE,
}


@dataclass(frozen=True)
class Slice:
    """A dashboard request: accepted values per filter column, a time grain, and a range of months."""

    filters: Mapping[str, Sequence] = field(default_factory=dict)
    grain: str = "month"
    first_month: date | None = None
    last_month: date | None = None

    def __post_init__(self) -> None:
        if (
            unknown_filters := self.filters.keys()
            - CUSTOMER_FILTERS
            - PAYMENT_FILTERS
            - PLAN_FILTERS
        ):
            raise ValueError(f"cannot filter on {', '.join(sorted(unknown_filters))}")
        if self.grain not in GRAINS:
            raise ValueError(f"the grain must be one of {', '.join(GRAINS)}")

    def applied_to(self, mart: DataFrame, columns: frozenset[str]) -> DataFrame:
        """Apply the filters on `columns` to `mart`. A None filter value matches nulls."""
        for name in sorted(self.filters.keys() & columns):
            values = list(self.filters[name])
            mart = mart.filter(
                col(name).isin(values) | (isnull(name) & lit(None in values))
            )
        return mart

    def has_begun_by(self, period_start: Column, grain: str = "month") -> Column:
        """Check whether the range starts in or before the `grain` period that begins on `period_start`."""
        return (
            period_start >= trunc(lit(self.first_month), grain)
            if self.first_month
            else period_start.isNotNull()
        )

    def lasts_until(self, month: Column) -> Column:
        return month <= self.last_month if self.last_month else month.isNotNull()


class Dashboard:
    """Serves `Slice` requests from the star schema tables, keyed by name.

    Instances hold only immutable DataFrames, so they are thread-safe. Every filter propagates to every
    measure through semi-joins on foreign keys, so rows are never duplicated:

    - Customer attributes select the customers, along with their movements and payments.
    - Tier selects the MRR on plans of that tier, so a plan change moves MRR from one tier to another. It
      also selects the payments of subscriptions on those plans, and the customers who ever had one.
    - Currency and status select payments, and the customers who made such a payment, with all their MRR.
    """

    def __init__(self, marts: Mapping[str, DataFrame]):
        self._marts = dict(marts)

    def answer(self, request: Slice) -> DataFrame:
        """Return one row of measures for each period in which the slice has data."""
        monthly_measures = self._monthly_figures(request)
        month = col("month")
        period = col("period_start")

        def sum_in_range(measure: str) -> Column:
            return coalesce(
                F.sum(when(request.has_begun_by(month), col(measure))), lit(0)
            )

        # Months before the range are excluded from sums, but kept until their balance has been forward-filled.
        balance = coalesce_zero(
            last("balance", ignorenulls=True).over(Window.orderBy(period))
        )
        return (
            monthly_measures.filter(request.lasts_until(month))
            .groupBy(trunc(month, request.grain).alias("period_start"))
            .agg(
                max_by("balance", when(isnotnull("balance"), month)).alias("balance"),
                *(
                    sum_in_range(name).cast(data_type).alias(name)
                    for name, data_type in _ADDITIVE_MEASURES.items()
                ),
            )
            .select(
                period,
                balance.alias("ending_mrr"),
                "net_mrr_change",
                "churned_mrr",
                "payments",
                "collected_cash",
                safe_divide("successes", "payments").alias("success_rate"),
                "new_customers",
                "cohort_ltv",
            )
            .filter(request.has_begun_by(period, request.grain))
        )

    def executive_view(self) -> DataFrame:
        """Return company-wide monthly measures, with MRR growth relative to the opening balance."""
        monthly_measures = self.answer(Slice())
        opening_mrr = col("ending_mrr") - col("net_mrr_change")
        return monthly_measures.select(
            col("period_start").alias("report_month"),
            "ending_mrr",
            "net_mrr_change",
            safe_divide("net_mrr_change", opening_mrr).alias("mrr_growth"),
            *monthly_measures.drop(
                "period_start", "ending_mrr", "net_mrr_change"
            ).columns,
        )

    def plans(self, request: Slice) -> DataFrame:
        """Return the plans in the requested tiers, for slicers and price lists."""
        return request.applied_to(
            self._marts["dim_plans"].withColumn("tier", coalesce_unknown("tier")),
            PLAN_FILTERS,
        )

    def _monthly_figures(self, request: Slice) -> DataFrame:
        """Aggregate each fact by `month` and union the results. Each row holds only one fact's measures."""
        succeeded = has_status("succeeded")
        payments_by_month = self._payments(request).groupBy(
            col("payment_month").alias("month")
        )
        signups_by_month = self._customers(request).groupBy(
            col("cohort_month").alias("month")
        )
        aggregates = [
            payments_by_month.agg(
                count("*").alias("payments"),
                count_if(succeeded).alias("successes"),
                sum_amount("amount", succeeded).alias("collected_cash"),
            ),
            signups_by_month.agg(
                count("*").alias("new_customers"),
                F.sum("lifetime_value").alias("cohort_ltv"),
            ),
        ]
        revenue = self._bridge(request).selectExpr(
            "event_month AS month",
            "ending_mrr AS balance",
            "net_mrr_change",
            "churned_mrr",
        )
        return union_all(
            [
                revenue,
                *(df.filter(request.has_begun_by(col("month"))) for df in aggregates),
            ]
        )

    def _bridge(self, request: Slice) -> DataFrame:
        """Build the slice's MRR bridge, filtering the movements before computing the running balance."""
        if not request.filters:
            return self._marts["mrr_by_month"]
        movements = self._marts["movement_facts"]
        if request.filters.keys() & PAYMENT_FILTERS:
            movements = _filter_by_keys(movements, self._payers(request), "customer_id")
        elif request.filters.keys() & CUSTOMER_FILTERS:
            movements = _filter_by_keys(
                movements, self._with_attributes(request), "customer_id"
            )

        def build_leg(plan_prefix: str, change: Column, *event_types: str) -> Column:
            leg = struct(
                col(f"{plan_prefix}_plan_id").alias("plan_id"), change.alias("change")
            )
            return when(is_event_type("upgraded", "downgraded", *event_types), leg)

        inflow = build_leg("new", col("new_mrr"), "created", "reactivated")
        outflow = build_leg("previous", -col("previous_mrr"), "canceled")
        legs = movements.select(
            "event_month", "event_type", inline(array_compact(array(inflow, outflow)))
        )
        flows = self._in_tiers(legs, request).groupBy("event_month")
        churned = sum_amount(-col("change"), is_event_type("canceled"))
        return with_ending_mrr(
            flows.agg(
                sum_amount("change").alias("net_mrr_change"),
                churned.alias("churned_mrr"),
            )
        )

    def _payments(self, request: Slice) -> DataFrame:
        payments = request.applied_to(self._marts["payment_facts"], PAYMENT_FILTERS)
        if request.filters.keys() & CUSTOMER_FILTERS:
            payments = _filter_by_keys(
                payments, self._with_attributes(request), "customer_id"
            )
        if request.filters.keys() & PLAN_FILTERS:
            payments = _filter_by_keys(
                payments,
                self._in_tiers(self._marts["dim_subscriptions"], request),
                "subscription_id",
            )
        return payments

    def _payers(self, request: Slice) -> DataFrame:
        """Return the customer IDs of the slice's payments, looking up attributes per customer, not per payment."""
        payment_request = Slice(
            {
                name: request.filters[name]
                for name in request.filters.keys() - CUSTOMER_FILTERS
            }
        )
        payers = self._payments(payment_request).select("customer_id").dropna()
        if not request.filters.keys() & CUSTOMER_FILTERS:
            return payers.distinct()
        customer_keys = self._with_attributes(request).select("customer_id")
        return (
            _prefilter_for_join(payers, customer_keys)
            .distinct()
            .join(customer_keys, "customer_id", "left_semi")
        )

    def _customers(self, request: Slice) -> DataFrame:
        customers = self._with_attributes(request)
        if request.filters.keys() & PAYMENT_FILTERS:
            return _filter_by_keys(customers, self._payers(request), "customer_id")
        if request.filters.keys() & PLAN_FILTERS:
            subscriptions = self._in_tiers(self._marts["dim_subscriptions"], request)
            return _filter_by_keys(
                customers, subscriptions, "customer_id", distinct=True
            )
        return customers

    def _with_attributes(self, request: Slice) -> DataFrame:
        return request.applied_to(self._marts["dim_customers"], CUSTOMER_FILTERS)

    def _in_tiers(self, df: DataFrame, request: Slice) -> DataFrame:
        """Keep rows whose `plan_id` is in the selected tiers; 'unknown' matches a missing plan or tier."""
        if not request.filters.keys() & PLAN_FILTERS:
            return df
        with_tier = join_catalogue(
            df, self._marts["dim_plans"].select("plan_id", "tier"), "plan_id", "left"
        )
        return request.applied_to(
            with_tier.withColumn("tier", coalesce_unknown("tier")), PLAN_FILTERS
        )


def _filter_by_keys(
    df: DataFrame, filter_df: DataFrame, key: str, distinct: bool = False
) -> DataFrame:
    """Semi-join `df` to `filter_df` on `key`.

    The first column of `df` must be its ID. Set `distinct` if `filter_df` has duplicate keys.
    """
    keys = filter_df.select(key).distinct() if distinct else filter_df.select(key)
    return join_dimension(
        _prefilter_for_join(df, keys), keys, key, "left_semi", spread_by=df.columns[0]
    ).select(df.columns)


def _prefilter_for_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop rows that cannot match, if joining to `keys` would require a shuffle."""
    return (
        df
        if can_broadcast(keys) or can_broadcast(df)
        else split_by_keys(df, keys, BLOOM_FILTER_WORDS)[0]
    )
