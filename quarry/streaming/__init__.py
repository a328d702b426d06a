"""Structured Streaming jobs: incremental loads, running aggregates and model scoring.

Every job keeps its progress in a checkpoint folder, so it can be stopped
after any micro-batch and restarted without losing or repeating input.
Sinks are written per batch id (overwrite of that batch's folder), which
makes a retried batch idempotent.
"""
