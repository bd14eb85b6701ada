"""Readers and writers: stored tables, feed snapshots, output folders."""
