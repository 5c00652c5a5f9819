"""Weather report time series and their joins to traffic counts."""
