"""Quote-specific operators: staging, quarantine, history, dashboard datasets, summaries, upserts."""
