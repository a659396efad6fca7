"""Structured Streaming jobs that ingest files from landing folders.

Each job starts a query and returns it. By default the query processes the available files and stops, so any scheduler
can run it; with ``poll_interval`` it keeps running. No job uses a watermark, because late rows must never be dropped.
"""
