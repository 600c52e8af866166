"""Monthly recurring revenue (MRR) metrics from the event ledger and subscription periods, and their reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from subtally.functions.dates import AS_OF, DAY, MONTH, calendar_periods
from subtally.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    sum_amount,
    sum_amount_over,
)
from subtally.functions.text import coalesce_unknown
from subtally.metrics.coverage import (
    customer_changes,
    accumulate_changes,
    period_changes,
)
from subtally.models.intermediate import booked_mrr_change, priced_events
from subtally.models.marts import MRR_FLOW_COLUMNS, monthly_flows, with_ending_mrr
from subtally.operators.frames import get_shuffle_partitions, union_all
from subtally.operators.joins import join_dimension
from subtally.operators.series import fill_gaps

INACTIVE = "inactive"
SEGMENT = ("acquisition_channel", "country")

# Waterfall chart steps in display order: (component, bridge column, sign).
WATERFALL_STEPS = (
    ("new", "new_mrr", 1),
    ("expansion", "expansion_mrr", 1),
    ("contraction", "contraction_mrr", -1),
    ("churn", "churned_mrr", -1),
    ("reactivation", "reactivation_mrr", 1),
)


def mrr_rollup(
    bridge: DataFrame, grains: tuple[str, ...] = ("quarter", "year")
) -> DataFrame:
    """Roll up the MRR bridge to each grain, with summed flows, the last month's ending MRR and the growth rate."""
    periods = (
        bridge.filter(isnotnull("event_month"))
        .select("*", calendar_periods("event_month", *grains))
        .groupBy("grain", "period_start")
        .agg(
            *(sum_amount(flow).alias(flow) for flow in MRR_FLOW_COLUMNS),
            max_by("ending_mrr", "event_month").alias("ending_mrr")
        )
    )
    opening_mrr = lag("ending_mrr").over(
        Window.partitionBy("grain").orderBy("period_start")
    )
    return periods.withColumn(
        "growth", safe_divide(col("ending_mrr") - opening_mrr, opening_mrr)
    )


def mrr_waterfall(bridge: DataFrame) -> DataFrame:
    """Unpivot the MRR bridge into five signed components per month for a waterfall chart."""
    step_structs = [
        struct(
            lit(component).alias("component"),
            lit(step_no).alias("step_no"),
            (col(flow) * sign).cast(TOTAL_TYPE).alias("amount"),
        )
        for step_no, (component, flow, sign) in enumerate(WATERFALL_STEPS, start=1)
    ]
    return bridge.filter(isnotnull("event_month")).select(
        "event_month", inline(array(*step_structs))
    )


def monthly_flows_by_segment(movements: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate MRR flows by channel, country and month, using 'unknown' for missing customers or segment values."""
    dated = movements.filter(isnotnull("event_month"))
    enriched = join_dimension(
        dated,
        customers.select("customer_id", *SEGMENT),
        "customer_id",
        "left",
        spread_by="event_id",
    )
    return monthly_flows(
        enriched.withColumns({name: coalesce_unknown(name) for name in SEGMENT}),
        SEGMENT,
    )


def mrr_bridge_by_segment(movements: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the MRR bridge by channel and country, by channel, by country and overall, each with its own balance.

    Subtotals are derived from the finest-grained aggregate, so the movements are grouped only once.
    """
    channel, country = SEGMENT
    segment_level = (
        when(isnotnull(channel) & isnotnull(country), "channel_country")
        .when(isnotnull(channel), "channel")
        .when(isnotnull(country), "country")
        .otherwise("total")
    )
    grouping_sets = [
        [*segment, "event_month"] for segment in (SEGMENT, [channel], [country], [])
    ]
    flows = (
        monthly_flows_by_segment(movements, customers)
        .groupingSets(grouping_sets, *SEGMENT, "event_month")
        .agg(*(sum_amount(flow).alias(flow) for flow in MRR_FLOW_COLUMNS))
        .select(segment_level.alias("segment_level"), "*")
    )
    return with_ending_mrr(flows, SEGMENT)


def mrr_snapshot(periods: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute month-end MRR, subscription counts and distinct customer counts from subscription periods only."""
    count_cols = ["subscriptions", "customers", "paying_customers"]
    return accumulate_changes(
        customer_changes(periods, MONTH, as_of), count_cols, MONTH, as_of
    ).select(
        col("day").alias("snapshot_month"),
        "mrr",
        col("subscriptions").alias("active_subscriptions"),
        col("customers").alias("active_customers"),
        "paying_customers",
    )


def unit_economics(
    bridge: DataFrame, snapshot: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute standard SaaS metrics for each snapshot month.

    Annual recurring revenue and MRR per paying customer come from the snapshot. The quick ratio is
    MRR gained divided by MRR lost. Churn rates divide lost MRR, gross or net of expansion, by the
    bridge's opening balance. A month without movements has no losses, so its churn rates are 0.
    """
    filled_bridge = fill_gaps(
        bridge, "event_month", MONTH, through=as_of, flows=MRR_FLOW_COLUMNS
    )
    joined = snapshot.join(
        filled_bridge.withColumnRenamed("event_month", "snapshot_month"),
        "snapshot_month",
        "left",
    )
    opening_mrr = col("ending_mrr") - col("net_mrr_change")
    gained_mrr = col("new_mrr") + col("expansion_mrr") + col("reactivation_mrr")
    lost_mrr = col("contraction_mrr") + col("churned_mrr")
    return joined.select(
        "snapshot_month",
        (col("mrr") * 12).cast(TOTAL_TYPE).alias("annual_recurring_revenue"),
        safe_divide("mrr", "paying_customers").alias("mrr_per_paying_customer"),
        safe_divide(gained_mrr, lost_mrr).alias("quick_ratio"),
        safe_divide(lost_mrr, opening_mrr).alias("gross_mrr_churn_rate"),
        safe_divide(lost_mrr - col("expansion_mrr"), opening_mrr).alias(
            "net_mrr_churn_rate"
        ),
    )


def daily_mrr_by_plan(
    periods: DataFrame, plans: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute daily subscription counts, distinct customers and MRR for every plan since the earliest period start."""
    count_cols = ["subscriptions", "customers"]
    changes = (
        customer_changes(periods, DAY, as_of, ["plan_id"])
        .groupBy("plan_id", "day")
        .agg(*(F.sum(name).alias(name) for name in (*count_cols, "mrr")))
    )
    # Add an empty change row per plan on the earliest day so that all series start on the same date.
    first_day = F.min("day").over(Window.partitionBy())
    padded_changes = union_all([changes, plans.select("plan_id")]).withColumn(
        "day", coalesce("day", first_day)
    )
    return accumulate_changes(padded_changes, count_cols, DAY, as_of, ["plan_id"]).toDF(
        "plan_id", "snapshot_date", "active_subscriptions", "active_customers", "mrr"
    )


def mrr_reconciliation(
    events: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    periods: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Reconcile the event ledger's balance with the period snapshot by month, breaking down the drift by cause.

    The ledger excludes orphan events (`orphan_mrr`) and price changes with an event type that it does
    not book (`unbooked_mrr`). Remaining drift, such as from missing or duplicate events, is `unexplained_mrr`.
    """
    known_ids = subscriptions.select("subscription_id", lit(True).alias("is_known"))
    dated = events.filter(isnotnull("event_date"))
    is_known = isnotnull("is_known")
    monthly_ledger = (
        priced_events(
            join_dimension(
                dated, known_ids, "subscription_id", "left", spread_by="event_id"
            ),
            plans,
        )
        .groupBy(col("event_month").alias("day"))
        .agg(
            sum_amount(booked_mrr_change(), is_known).alias("ledger_mrr"),
            sum_amount(booked_mrr_change(), ~is_known).alias("orphan_mrr"),
            sum_amount(
                "mrr_change", is_known & (col("movement_type") == "other")
            ).alias("unbooked_mrr"),
        )
    )
    snapshot = accumulate_changes(
        period_changes(periods, MONTH, as_of), [], MONTH, as_of
    )
    window = Window.orderBy("day")
    drift = col("mrr") - col("ledger_mrr")
    return (
        union_all([snapshot, monthly_ledger])
        .withColumns(
            {
                name: sum_amount_over(name, window)
                for name in ("ledger_mrr", "orphan_mrr", "unbooked_mrr")
            }
        )
        .filter(isnotnull("mrr"))
        .select(
            col("day").alias("snapshot_month"),
            col("mrr").alias("snapshot_mrr"),
            "ledger_mrr",
            drift.alias("drift"),
            "orphan_mrr",
            "unbooked_mrr",
            (drift - col("orphan_mrr") - col("unbooked_mrr")).alias("unexplained_mrr"),
        )
    )


def customer_mrr_by_month(periods: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each customer's month-end MRR, state and change type, starting from their first active month end.

    The state is the tier of the highest-priced active period, or 'inactive'. Periods are pre-aggregated to
    changes per customer, price and month, which limits skew from large customers. The changes are repartitioned
    by customer once, so the much larger customer-month table is built without another shuffle.
    """
    group_cols = ["customer_id", "price", "tier"]
    priced_periods = periods.filter(isnotnull("customer_id")).withColumns(
        {"price": coalesce_zero("mrr"), "tier": coalesce_unknown("tier")}
    )
    # An explicit count stops adaptive query execution from coalescing partitions that will grow much larger.
    num_partitions = get_shuffle_partitions(periods.sparkSession)
    changes = period_changes(priced_periods, MONTH, as_of, group_cols).repartition(
        num_partitions, "customer_id"
    )
    price_desc_key = when(col("subscriptions") > 0, struct(-col("price"), "tier"))
    customer_months = (
        accumulate_changes(
            changes.filter(col("subscriptions") != 0),
            ["subscriptions"],
            MONTH,
            as_of,
            group_cols,
        )
        .groupBy("customer_id", col("day").alias("snapshot_month"))
        .agg(
            sum_amount("mrr").alias("mrr"), F.min(price_desc_key)["tier"].alias("tier")
        )
    )

    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_month")
    mrr = col("mrr")
    previous_mrr = col("previous_mrr")
    change_type = (
        when(mrr == previous_mrr, "none")
        .when(col("paid_months") == 0, "new")
        .when(previous_mrr == 0, "reactivation")
        .when(mrr == 0, "churn")
        .when(mrr > previous_mrr, "expansion")
        .otherwise("contraction")
    )
    return customer_months.withColumns(
        {
            "previous_mrr": coalesce_zero(lag("mrr").over(customer_window)),
            "paid_months": count_if(mrr != 0).over(
                customer_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).select(
        "customer_id",
        "snapshot_month",
        "mrr",
        "previous_mrr",
        coalesce("tier", lit(INACTIVE)).alias("state"),
        change_type.alias("change_type"),
    )
