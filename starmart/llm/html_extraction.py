"""Main-text extraction from web pages by wrapper induction, with one wrapper learned per host and layout.

Each page is aligned with the most common outline of its layout using simple tree matching. Text that is constant
at an aligned node belongs to the template; nodes whose text varies are slots. The article is the slot with the
most variable prose, plus the variable prose next to it. Menus, ads and comments also vary, so they are detected
by their links, position and markup.

Pages are aligned independently, only counts are shuffled, and each page is joined only to the slots of its own
outline, so a host can have any number of pages and slots.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.batches import (
    SLICE_ROWS,
    make_arrow_udf,
    map_batches,
    map_slices,
    iter_rows,
)
from starmart.llm.layouts import cluster, frame_of, likeness
from starmart.llm.outlines import Outline, parse_page, slots, text_hash
from starmart.llm.spans import to_strings
from starmart.llm.urls import extract_host
from starmart.llm.wrappers import Slot, Wrapper, element_count
from starmart.operators.joins import materialize_lookup, broadcast_if_fits
from starmart.storage.scratch import interim_tables, materialize

_BLOCK_FIELDS = {
    "containers": pa.list_(pa.int32()),
    "hashes": pa.list_(pa.int64()),
    "weights": pa.list_(pa.int32()),
    "in_records": pa.list_(pa.bool_()),
}
_SUMMARY_SCHEMA = pa.schema(
    {"host": pa.string(), "frame": pa.string(), "outline": pa.string(), **_BLOCK_FIELDS}
)
_LAYOUT_MEMBERS_SCHEMA = pa.schema(
    {"host": pa.string(), "frame": pa.string(), "leader": pa.string()}
)
_SLOT_VALUE_TYPE = pa.struct(
    {
        "slot": pa.int64(),
        "hash": pa.int64(),
        "weight": pa.int32(),
        "in_record": pa.bool_(),
    }
)
_SLOT_VALUES_SCHEMA = pa.schema(
    {"layout": pa.int64(), "pages": pa.int64(), "fillings": pa.list_(_SLOT_VALUE_TYPE)}
)

_CONSTANT_TEXT_THRESHOLD = 0.8

_MaterializeFn = Callable[[DataFrame, str], DataFrame]


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace ``text`` with the article in each row's ``html``, one block per line, or empty if there is none.

    ``wrappers`` is the output of :func:`induce_wrappers` and is induced from ``pages`` by default. Each page uses
    the wrapper of its host's most similar layout. A page with a null ``url``, or whose host has no wrapper, falls
    back to single-page extraction. Null ``html`` is treated as empty. Ties in weight go to the first region.
    Duplicate rows are preserved, and empty input returns an empty result.
    """
    spark = pages.sparkSession
    with interim_tables(spark) as materialize_interim:
        summaries = materialize_interim(_summarise_pages(pages), "summaries")
        if wrappers is None:
            wrappers = materialize_interim(
                _induce_from_summaries(
                    summaries, _CONSTANT_TEXT_THRESHOLD, materialize_interim
                ),
                "wrappers",
            )
        lookup = materialize_lookup(
            _match_wrappers(summaries, wrappers), "fitted-wrappers"
        )
    outline_hash = make_arrow_udf(spark, _hash_outlines, "long")(pages["html"])
    join_condition = (extract_host(pages["url"]) == lookup["host"]) & (
        outline_hash == lookup["outline_hash"]
    )
    text = make_arrow_udf(spark, _extract_main_text_batch, "string")(
        pages["html"], lookup["wrapper"]
    )
    passthrough_columns = [
        pages[f"`{name.replace('`', '``')}`"]
        for name in pages.columns
        if name.lower() != "text"
    ]
    return pages.join(lookup, join_condition, "left").select(
        *passthrough_columns, text.alias("text")
    )


def induce_wrappers(
    pages: DataFrame, constant_threshold: float = _CONSTANT_TEXT_THRESHOLD
) -> DataFrame:
    """Return one row per ``host``, ``layout`` and ``slot``, for slots populated on at least two pages of a layout.

    Duplicate pages count once. A text is constant if it appears in its slot on at least ``constant_threshold`` of
    the pages that populate that slot. A slot populated on only one page has nothing to be compared with, so it is
    evaluated from that page alone.
    """
    with interim_tables(pages.sparkSession) as materialize_interim:
        return materialize(
            _induce_from_summaries(
                _summarise_pages(pages), constant_threshold, materialize_interim
            ),
            "wrappers",
        )


def _summarise_pages(pages: DataFrame) -> DataFrame:
    with_host = pages.select(
        extract_host(F.col("url")).alias("host"), F.col("html").alias("text")
    ).where("host != ''")
    return map_slices(
        with_host, _summarise_batch, from_arrow_schema(_SUMMARY_SCHEMA).toDDL()
    ).where(F.size("hashes") > 0)


def _induce_from_summaries(
    summaries: DataFrame, constant_threshold: float, materialize_interim: _MaterializeFn
) -> DataFrame:
    canonical_page = F.min(F.struct("outline", "frame", *_BLOCK_FIELDS)).alias("page")
    deduplicated = summaries.groupBy("host", F.xxhash64("hashes")).agg(canonical_page)
    deduplicated = materialize_interim(
        deduplicated.select("host", "page.*"), "outlines"
    )
    outline_counts = deduplicated.groupBy("host", "frame", "outline").count()
    most_common = F.max(F.struct("count", F.length("outline"), "outline")).alias(
        "commonest"
    )
    frames = materialize_interim(
        outline_counts.groupBy("host", "frame").agg(
            F.sum("count").alias("pages"), most_common
        ),
        "frames",
    )
    by_host = (
        frames.select("host", "frame", "pages")
        .repartition("host")
        .sortWithinPartitions("host")
    )
    members = materialize_interim(
        map_batches(
            by_host,
            _assign_layout_members,
            from_arrow_schema(_LAYOUT_MEMBERS_SCHEMA).toDDL(),
        ),
        "members",
    )
    by_layout = frames.join(members, ["host", "frame"]).groupBy("host", "leader")
    layouts = by_layout.agg(
        F.max("commonest")["outline"].alias("pivot"), F.sum("pages").alias("pages")
    )
    layouts = layouts.where(F.col("pages") > 1).withColumn(
        "layout", F.xxhash64("host", "leader")
    )
    layouts = broadcast_if_fits(materialize_interim(layouts, "pivots"))
    with_pivot = deduplicated.join(broadcast_if_fits(members), ["host", "frame"]).join(
        layouts, ["host", "leader"]
    )
    with_pivot = with_pivot.select(
        "layout", "pages", "pivot", "outline", *_BLOCK_FIELDS
    )
    slot_values = map_batches(
        with_pivot, _extract_slot_values, from_arrow_schema(_SLOT_VALUES_SCHEMA).toDDL()
    )
    return _aggregate_slot_stats(
        slot_values, constant_threshold, materialize_interim
    ).join(layouts, "layout")


def _aggregate_slot_stats(
    slot_values: DataFrame,
    constant_threshold: float,
    materialize_interim: _MaterializeFn,
) -> DataFrame:
    """Count each text per slot, then aggregate by slot. The null-hash row counts the pages that populate a slot."""
    exploded = slot_values.select("layout", "pages", F.inline("fillings"))
    by_text = exploded.groupBy("layout", "pages", "slot", "hash")
    count_exprs = F.count("*").alias("seen"), F.count_if("in_record").alias(
        "in_records"
    )
    text_counts = materialize_interim(
        by_text.agg(*count_exprs, F.max("weight").alias("weight")), "texts"
    )
    shared_slots = text_counts.where(F.col("hash").isNull() & (F.col("seen") > 1))
    shared_slots = broadcast_if_fits(
        shared_slots.select("layout", "slot", F.col("seen").alias("filled"))
    )
    is_constant = F.col("seen") >= F.greatest(
        F.lit(2), constant_threshold * F.col("filled")
    )
    variable_weight = F.sum(F.when(is_constant, 0).otherwise(F.col("weight")))
    constant_weight = F.sum(
        F.when(is_constant, F.col("weight") * F.col("seen")).otherwise(0)
    )
    slot_stats = (
        text_counts.join(shared_slots, ["layout", "slot"])
        .groupBy("layout", "pages", "slot", "filled")
        .agg(
            (variable_weight / F.col("filled")).alias("weight"),
            F.sort_array(F.collect_list(F.when(is_constant, F.col("hash")))).alias(
                "constants"
            ),
            (constant_weight > variable_weight).alias("is_mostly_constant"),
            (F.col("filled") >= constant_threshold * F.col("pages")).alias("is_usual"),
            (2 * F.max("in_records") >= F.col("filled")).alias("is_record"),
        )
    )
    return slot_stats.select("layout", "slot", *Slot._fields)


def _match_wrappers(summaries: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return the most similar layout's JSON ``wrapper`` for each host and outline, limited to that outline's slots."""
    spark = summaries.sparkSession
    outlines = summaries.select("host", "frame", "outline").distinct()
    layouts = wrappers.select("host", "leader", "layout", "pivot").distinct()
    pairs = outlines.select("host", "frame").distinct().join(layouts, "host")
    pairs = pairs.withColumn(
        "likeness",
        make_arrow_udf(spark, _compute_similarities, "double")("frame", "leader"),
    )
    nearest = pairs.groupBy("host", "frame").agg(
        F.max(F.struct("likeness", "leader", "layout", "pivot")).alias("best")
    )
    matched = outlines.join(nearest, ["host", "frame"]).selectExpr(
        "best.layout", "best.pivot", "outline AS text"
    )
    outline_slots = map_slices(
        matched,
        _map_slots_to_outlines,
        "layout long, outline_hash long, slots array<long>",
    )
    slot_stats = outline_slots.select(
        "layout", "outline_hash", F.explode("slots").alias("slot")
    ).join(wrappers, ["layout", "slot"])
    sorted_slots = F.sort_array(F.collect_list(F.struct("slot", *Slot._fields))).alias(
        "slots"
    )
    outline_wrappers = slot_stats.groupBy("host", "outline_hash", "pivot", "pages").agg(
        sorted_slots
    )
    return outline_wrappers.select(
        "host",
        "outline_hash",
        F.to_json(F.struct("pivot", "pages", "slots")).alias("wrapper"),
    )


def _summarise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each page's frame and outline, with the features of every non-boilerplate block."""
    rows = []
    for host, markup in zip(to_strings(batch["host"]), to_strings(batch["text"])):
        page = parse_page(markup)
        outline = Outline.of(page.outline)
        blocks = [
            block
            for block in zip(page.nodes, page.link_chars, page.texts)
            if not outline.is_furniture[block[0]]
        ]
        summary = (
            [outline.containers[node] for node, _, _ in blocks],
            [text_hash(text) for _, _, text in blocks],
            [
                (len(text) - link_chars) // element_count(outline, page.instances, node)
                for node, link_chars, text in blocks
            ],
            [element_count(outline, page.instances, node) > 1 for node, _, _ in blocks],
        )
        rows.append(
            dict(
                zip(
                    _SUMMARY_SCHEMA.names,
                    (host, frame_of(page.outline), page.outline, *summary),
                )
            )
        )
    return pa.RecordBatch.from_pylist(rows, _SUMMARY_SCHEMA)


def _assign_layout_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"host": host, "frame": frame, "leader": leader}
        for host, frames in itertools.groupby(
            iter_rows(batches), key=lambda row: row[0]
        )
        for frame, leader in cluster(
            {frame: page_count for _, frame, page_count in frames}
        ).items()
    )
    return _to_record_batches(rows, _LAYOUT_MEMBERS_SCHEMA)


def _extract_slot_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def align_page(
        layout: int, page_count: int, pivot: str, outline: str, *blocks: list[int]
    ) -> dict:
        slot_by_node = slots(outline, pivot)
        slot_values = {
            (slot_by_node[node], digest): (weight, in_record)
            for node, digest, weight, in_record in zip(*blocks)
        }
        slot_values |= {
            (slot, None): (0, in_record)
            for (slot, _), (_, in_record) in slot_values.items()
        }
        return {
            "layout": layout,
            "pages": page_count,
            "fillings": [(*key, *value) for key, value in slot_values.items()],
        }

    return _to_record_batches(
        itertools.starmap(align_page, iter_rows(batches)), _SLOT_VALUES_SCHEMA
    )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(rows, SLICE_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _compute_similarities(frames: pa.Array, leaders: pa.Array) -> pa.Array:
    return pa.array(
        map(likeness, to_strings(frames), to_strings(leaders)), pa.float64()
    )


def _map_slots_to_outlines(batch: pa.RecordBatch) -> pa.RecordBatch:
    outlines = batch["text"].to_pylist()
    pivots = batch["pivot"].to_pylist()
    columns = {
        "layout": batch["layout"],
        "outline_hash": pa.array(map(text_hash, outlines), pa.int64()),
        "slots": pa.array(map(slots, outlines, pivots), pa.list_(pa.int64())),
    }
    return pa.record_batch(columns)


def _hash_outlines(markups: pa.Array) -> pa.Array:
    return pa.array(
        [text_hash(parse_page(markup).outline) for markup in to_strings(markups)],
        pa.int64(),
    )


def _extract_main_text_batch(markups: pa.Array, wrappers: pa.Array) -> pa.Array:
    pairs = zip(to_strings(markups), wrappers.to_pylist())
    return pa.array(
        [
            Wrapper.of(wrapper).main_text(parse_page(markup))
            for markup, wrapper in pairs
        ],
        pa.string(),
    )
