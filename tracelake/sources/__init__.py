"""Readers and writers: table files, Bronze partitions, span logs, upserts."""
