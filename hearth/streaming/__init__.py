"""Structured Streaming jobs: ingest, stream-table and stream-stream joins,
hopping and tumbling windows, running totals and report refreshes.

Every job takes its input stream, output folders and a checkpoint folder, so
it resumes where it stopped after a failure or restart.
"""
