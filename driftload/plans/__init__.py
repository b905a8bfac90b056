"""Predefined batch jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write
tables also take ``output_dir``; see ``Warehouse``.
"""
