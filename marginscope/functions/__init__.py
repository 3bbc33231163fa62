"""Column expressions: exact arithmetic, measures, row scopes, months and text matching. None of them is a UDF."""
