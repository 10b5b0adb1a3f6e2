"""Reports, lookup tables and incremental updates for the raw film table."""
