"""Tests for the row digests that a warehouse replacement retains from the old tables while rebuilding them."""

from __future__ import annotations

from starmart.plans.warehouse.queries import get_or_build_warehouse
from starmart.plans.warehouse.replacement import _compute_digests
from starmart.plans.warehouse.store import TABLES
from starmart.sources.archive import Archive
from tests.comparison import collect_rows


def test_row_digests_are_16_bytes_and_do_not_collide(spark, awkward_dir):
    warehouse = get_or_build_warehouse(Archive(spark, awkward_dir))
    stored_rows = [
        (name, *row) for name in TABLES for row in collect_rows(warehouse.read(name))
    ]
    digests = [
        (row.table_name, bytes(row.digest))
        for row in _compute_digests(warehouse, "before").collect()
    ]
    assert {len(digest) for _, digest in digests} == {16}
    assert (len(digests), len(set(digests))) == (
        len(stored_rows),
        len(set(stored_rows)),
    )
