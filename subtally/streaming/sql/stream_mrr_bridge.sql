SELECT * FROM mrr_by_month
