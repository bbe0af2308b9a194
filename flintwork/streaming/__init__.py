"""Structured Streaming jobs: incremental ingest with quarantine, event-time
windows with late data, and scoring of arriving messages.

Every job writes through ``foreachBatch`` into one folder per micro-batch id
(overwritten if the batch is replayed after a failure), and keeps its progress
and operator state in a checkpoint folder, so a stopped job resumes where it
left off without losing or repeating rows.
"""
