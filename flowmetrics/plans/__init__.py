"""Whole jobs: loading, the stored tables, the refresh run and the named
queries that read a data root."""
