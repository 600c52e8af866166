"""Multi-step jobs that write to the warehouse: load, build, refresh, merge and incremental update."""
