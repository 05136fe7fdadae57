"""DataFrame-to-DataFrame operators: readings, rollups, periods, reports, ingest."""
