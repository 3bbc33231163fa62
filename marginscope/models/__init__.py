"""Statistical models over the margin table. Spark computes features and scores; only coefficients are collected."""
