"""Structured Streaming forms of the jobs: arriving rows, checkpoints, sink tables.

Every stream runs with a checkpoint in the shared state folder and writes
through a sink that commits each micro-batch exactly once: the file sink's
commit log for appended rows, or an idempotent versioned upsert keyed by
the micro-batch id.  A stopped query resumes from its checkpoint without
losing or repeating output.
"""
