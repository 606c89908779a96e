"""Whole jobs and the query catalogue, one function per query over a folder of tables."""
