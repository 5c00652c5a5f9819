"""Pre-load data quality checks on the raw inputs and post-load audits of the warehouse."""
