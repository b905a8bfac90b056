"""Structured Streaming jobs. Each keeps a table up to date and resumes from its checkpoint.

No job sets a watermark, because late data must never be dropped. Jobs that read from tables take
``(spark, data_dir, output_dir, pace)`` and return their output table once they have caught up.
"""
