"""Incrementally update decisions, tables and alerts as new log records arrive.

A security log must not drop late rows, so no stream here uses a watermark. Spark's state store
deduplicates and aggregates by key; each micro-batch then updates the stored results for only
the affected keys, using the same operators as the batch jobs.
"""
