"""Models fitted to price bars: forecasts, factors, clusters, portfolio weights and anomaly scores."""
