"""Statistical models of the gold moves table. All are fitted on every row, collecting only per-feature aggregates."""
