"""Streaming jobs that incrementally update tables as count files and weather lines arrive.

Rows can arrive years late and must not be dropped, so the jobs use neither watermarks nor a state store, which
would grow without bound. A job's state is its output table: each micro-batch is merged into the affected
partitions and committed together with its batch ID, so a restart never applies a batch twice.
"""
