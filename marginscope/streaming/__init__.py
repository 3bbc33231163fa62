"""Structured Streaming jobs that incrementally maintain stored tables.

Invoices can arrive months late and late rows must not be dropped, so there are no watermarks. State that grows with
the number of dates is kept in Spark's state store. State that grows with the number of lines is kept in a stored table,
and each micro-batch reads only the partitions it touches. Every write is idempotent, so replaying a batch is a no-op.
"""
