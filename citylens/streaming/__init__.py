"""Structured Streaming versions of the reports and the raw-line ingest.

Each job reads a table as a stream of files, keeps its state in a checkpoint
(so a restart after a stop neither loses nor double-counts rows), and writes
its result table after every micro-batch.
"""
