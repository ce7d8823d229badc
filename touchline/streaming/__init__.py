"""Structured Streaming jobs that incrementally update stored tables.

Each job processes the data that has arrived since its last run with the same ``output_dir``, then returns
the table. No watermark is set, because corrections arrive weeks late and must still be applied. Every
batch is idempotent, so neither arrival order nor a restart changes the result.
"""
