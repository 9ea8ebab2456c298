"""DataFrame -> DataFrame building blocks, keyed by ticker code and ordered by date."""
