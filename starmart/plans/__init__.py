"""Batch jobs, with one package per subject area.

In each package, the topic modules operate on DataFrames and tables, ``queries`` runs them on an archive
directory, and each ``.sql`` file specifies the result of the query of the same name in plain SQL.
"""
