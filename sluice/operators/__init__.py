"""DataFrame-to-DataFrame operators: running totals, windows, anomaly scores,
deduplication, ordering, as-of joins, models and routing."""
