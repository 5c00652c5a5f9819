"""Exact statistics of the traffic counts: totals, rankings, time series and distributions."""
