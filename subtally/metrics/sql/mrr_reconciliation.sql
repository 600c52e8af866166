SELECT
    snapshot_month, snapshot_mrr, ledger_mrr, snapshot_mrr - ledger_mrr AS drift,
    all_events_mrr - ledger_mrr AS orphan_mrr, unbooked_mrr, drift - orphan_mrr - unbooked_mrr AS unexplained_mrr
FROM (
    SELECT
        snapshot_month,
        mrr AS snapshot_mrr,
        (SELECT coalesce(sum(booked_mrr), 0) FROM booked_events WHERE event_month <= snapshot_month) AS ledger_mrr,
        (SELECT coalesce(sum(booked_mrr), 0) FROM priced_events WHERE event_month <= snapshot_month) AS all_events_mrr,
        (
            SELECT coalesce(sum(mrr_change), 0) FROM booked_events
            WHERE event_month <= snapshot_month AND movement_type = 'other'
        ) AS unbooked_mrr
    FROM mrr_snapshot
)
