"""Build the flat raw film table from catalogue listings and fetched documents."""
