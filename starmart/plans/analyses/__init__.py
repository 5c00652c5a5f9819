"""Analyses over the stored warehouse: cross-tabulations, SQL views, and chart series."""
