"""Incrementally refresh the stored MRR bridge and log restatements caused by late-arriving events.

A load is the set of events that arrived in one month, in any number of files. Each run reads only new or changed
event files and stores per-file event counts by type, load month and event month. The bridge and the log are
derived from these counts, so a load can receive more events after it was first applied.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from subtally.functions.dates import month_of
from subtally.functions.money import sum_amount_over
from subtally.functions.text import parse_date
from subtally.models.graph import Models
from subtally.models.intermediate import priced_events
from subtally.models.marts import bridge_of_flows, monthly_flows
from subtally.models.staging import stg_subscription_events
from subtally.operators.frames import union_all
from subtally.operators.joins import join_dimension
from subtally.sources.paths import file_fingerprint, list_files, modified_since_oldest
from subtally.sources.raw import resolve_raw_path
from subtally.sources.scratch import materialize
from subtally.sources.tables import Table
from subtally.sources.warehouse import Warehouse

_EVENT_GROUP_COLUMNS = (
    "fingerprint",
    "load_month",
    "event_date",
    "event_type",
    "previous_plan_id",
    "new_plan_id",
)


def refresh_bridge(warehouse: Warehouse) -> DataFrame:
    """Ingest new event files, refresh the `incremental_mrr` mart, and return the restatement log.

    New loads are appended to the log, which is overwritten only if an earlier load has changed. Processed files are
    recorded in the same commit as the event counts, so an interrupted run never applies a file twice.
    """
    models = Models(warehouse.read_raw)
    booked_df = _ingest_new_files(warehouse, models).read().filter("is_booked")
    total_amounts = {
        name: col(name) * col("events")
        for name in ("previous_mrr", "new_mrr", "mrr_change")
    }
    movements_df = priced_events(booked_df, models.stg_plans).withColumns(total_amounts)
    deltas_df = materialize(
        monthly_flows(movements_df, ["load_month"], movements=F.sum("events"))
    )

    log_table = warehouse.report("mrr_restatements")
    restatements_df = _compute_restatements(deltas_df)
    if log_table.exists() and log_table.read().exceptAll(restatements_df).isEmpty():
        log_table.append(restatements_df.exceptAll(log_table.read()))
    else:
        log_table.replace(restatements_df)
    warehouse.mart("incremental_mrr").replace(bridge_of_flows(deltas_df))
    return log_table.read()


def _ingest_new_files(warehouse: Warehouse, models: Models) -> Table:
    """Update and return the event counts table, adding counts for new files and dropping those of deleted files.

    Orphan events keep their subscription_id and are retried on every run, since the subscription may arrive
    late. Each file also gets a marker row with a null count, so files without events are marked as processed.
    """
    spark = warehouse.spark
    counts_table = warehouse.report("mrr_event_tallies")
    files_df = materialize(
        list_files(
            spark, resolve_raw_path(spark, warehouse.data_dir, "subscription_events")
        )
    )
    retained_dfs, new_files_df = [], files_df
    if counts_table.exists():
        retained_dfs = [counts_table.read().join(files_df, "fingerprint", "left_semi")]
        new_files_df = materialize(
            files_df.join(
                counts_table.read().filter(isnull("events")), "fingerprint", "left_anti"
            )
        )

    load_month = month_of(
        coalesce(parse_date("loaded_at"), parse_date("event_date"))
    ).alias("load_month")
    recent_raw_df = models.raw("subscription_events").filter(
        modified_since_oldest(new_files_df)
    )
    events_df = stg_subscription_events(
        recent_raw_df, load_month, file_fingerprint().alias("fingerprint")
    )
    valid_events_df = events_df.dropna(subset=["subscription_id", "event_date"])
    new_counts_df = (
        join_dimension(
            valid_events_df,
            new_files_df,
            "fingerprint",
            "left_semi",
            spread_by="event_id",
        )
        .withColumn("event_date", month_of("event_date"))
        .groupBy(*_EVENT_GROUP_COLUMNS, "subscription_id")
        .agg(count("*").alias("events"))
    )
    known_subscriptions_df = models.stg_subscriptions.select(
        "subscription_id", lit(True).alias("is_known")
    )
    updated_counts_df = (
        union_all([new_counts_df, *(df.filter("NOT is_booked") for df in retained_dfs)])
        .join(known_subscriptions_df, "subscription_id", "left")
        .groupBy(
            *_EVENT_GROUP_COLUMNS,
            when(isnull("is_known"), col("subscription_id")).alias("subscription_id"),
            isnotnull("is_known").alias("is_booked"),
        )
        .agg(F.sum("events").alias("events"))
    )
    return counts_table.replace(
        union_all(
            [
                updated_counts_df,
                files_df.select("fingerprint"),
                *(df.filter("is_booked") for df in retained_dfs),
            ]
        )
    )


def _compute_restatements(deltas_df: DataFrame) -> DataFrame:
    """Return the MRR metrics of each event month affected by a load, as of that load.

    `deltas_df` has one row per load and event month. Each month's net change is forward-filled across loads
    that do not affect it, so a running total within a load gives the point-in-time balance.
    """
    month_window = Window.partitionBy("event_month").orderBy("load_no")
    last_load_no = F.max("load_no").over(Window.partitionBy())
    load_window = Window.partitionBy("after_load").orderBy("event_month")
    return (
        deltas_df.withColumn("load_no", dense_rank().over(Window.orderBy("load_month")))
        .withColumns(
            {
                "net_delta": col("net_mrr_change"),
                "net_mrr_change": sum_amount_over("net_mrr_change", month_window),
                "holds_through": coalesce(
                    lead("load_no").over(month_window) - 1, last_load_no
                ),
            }
        )
        .withColumn("after_load", explode(sequence("load_no", "holds_through")))
        .withColumn("ending_mrr", sum_amount_over("net_mrr_change", load_window))
        .filter(col("after_load") == col("load_no"))
        .select(
            "load_month",
            "event_month",
            "movements",
            "net_delta",
            "net_mrr_change",
            "ending_mrr",
            (col("event_month") < col("load_month")).alias("is_restatement"),
        )
    )
