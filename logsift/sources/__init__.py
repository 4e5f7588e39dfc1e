"""Readers and writers: line files, lookups, keyed JSON and TSV reports."""
