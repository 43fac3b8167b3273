"""Streaming jobs that update tables incrementally as input arrives.

Each job takes ``(spark, data_dir, settings)``, processes the input that arrived since its last run with the same output
directory, and returns its table. No stream uses a watermark, so corrections are applied however late they arrive.
"""
