"""Road traffic: per-minute features, flow forecasting and congestion warnings."""
