"""Batch jobs that read stored input and produce a persisted result or a report."""
