"""Traffic models: seasonal factors, annual averages, road types, predictions and forecasts."""
