"""DuckDB SQL equivalents of the saved analysis queries, with one module per analytics module."""
