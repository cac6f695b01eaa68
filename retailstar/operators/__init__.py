"""DataFrame-to-DataFrame building blocks: dedup, fact lines, lookups,
merges and validation."""
