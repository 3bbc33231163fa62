"""Reusable DataFrame operators that preserve parallelism under heavy key skew."""
