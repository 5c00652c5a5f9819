"""Incremental loads that apply new and late-arriving deliveries to stored tables without a full rebuild."""
