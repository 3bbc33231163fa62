"""Analyses that go beyond the standard reports. Each takes DataFrames and returns a DataFrame.

Most of them aggregate the margin table to one row per key and month or day before applying a window. Window partition
size is therefore bounded by the date range, even for a skewed account or product with a third of all lines.
"""
