"""DataFrame-to-DataFrame operators: validation, dedup, aggregates, corpus logic."""
