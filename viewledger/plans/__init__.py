"""Multi-step jobs that write to the warehouse: daily loads, backfills and merges."""
