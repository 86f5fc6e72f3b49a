"""Structured Streaming jobs that ingest files from a directory and resume after restarts."""
