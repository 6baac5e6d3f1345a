"""Structured Streaming jobs: position ingest, feature-table sink, dedup and live totals.

Every job checkpoints its progress, writes each micro-batch to a folder
named by the batch id (so a replayed batch overwrites its own output and
never duplicates rows) and reads results back as latest-by-key views.
"""
