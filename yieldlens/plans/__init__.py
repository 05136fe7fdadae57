"""Jobs that write tables: the partitioned history, the daily table, ingest runs."""
