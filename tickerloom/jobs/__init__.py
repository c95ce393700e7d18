"""Batch jobs that write output: the market and watchlist pipelines, loaders and incremental tables."""
