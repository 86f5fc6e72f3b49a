"""Batch jobs that read from and write to caller-supplied locations."""
