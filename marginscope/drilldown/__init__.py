"""Saved queries for each intermediate report step, used to trace a reported figure back to its ledger lines."""
