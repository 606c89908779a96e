"""rivulet: Spark jobs that turn delivered station drops into trustworthy tables and
publish a notes corpus as linked, searchable site data."""
