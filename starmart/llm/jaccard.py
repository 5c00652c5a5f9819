"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in tiles within a size band. A hashed bitmap per set gives an upper bound on each overlap, and
only pairs that could still reach the threshold have their sorted arrays intersected. Size bands alone would
still require an all-pairs comparison, so three lossless pruning steps run first:

1. Exact deduplication: documents with identical sets are reduced to one representative.
2. Screening: a set with too many shingles that occur in no other set cannot match. Counting a fixed fraction of
   the hash range across all documents is enough to rule out most of a corpus.
3. Prefix filtering: matching sets must share one of their rarest shingles, so only those that do are compared.
   Boilerplate shingles are frequent and therefore generate no candidate pairs.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import shingles
from starmart.llm.batches import map_slices
from starmart.llm.components import connected_components
from starmart.operators.joins import broadcast_if_fits, allow_skew_join
from starmart.storage.scratch import interim_tables, materialize

# Step 2 samples this multiple of the maximum fraction of shingles that can be unique to a matching set.
_SCREEN_MARGIN = 5 / 3
# Bands are slightly wider than the threshold requires, so rounding never puts matching sets two bands apart.
_BAND_MARGIN = 1.001


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words
    produces a single shingle of all its words. Null texts and texts without words are never linked.
    A tile holds two blocks of about ``block_sets`` sets or ``block_shingles`` shingles, whichever is smaller.
    """

    shingle_words: int = 5
    percent: int = 80
    block_sets: int = 256
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )

    def components(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per integer id, with ``n_shingles``, ``component_id``, ``n_links`` and ``n_rows``.

        ``component_id`` is the minimum id in the document's connected component, including its own, and ``n_links``
        is the number of other documents directly linked to it. The ``n_rows`` rows that share an id count as one
        document; if their texts differ, the set with the smallest fingerprint is used. Rows with a null id are
        dropped, other columns are ignored, and empty input returns an empty result.
        """
        texts = documents.select(
            F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
        )
        texts = texts.filter(F.col("id").isNotNull())
        with interim_tables(documents.sparkSession) as materialize_interim:
            members, candidates = self._screen(texts, materialize_interim)
            candidate_lookup = broadcast_if_fits(candidates)
            sets = self._sets(
                texts.join(candidate_lookup, "id", "semi"), share=1.0
            ).join(candidate_lookup, ["id", "fingerprint"])
            sets = materialize_interim(
                sets.drop("fingerprint").dropDuplicates(["id"]), "sets"
            )
            block_assignments = self._seats(
                materialize_interim(self._leaders(sets), "leaders")
            )
            links = materialize(self._compare(block_assignments, sets), "linked")
        roots = connected_components(links.select("id", "root")).withColumnRenamed(
            "node", "set_id"
        )
        degrees = links.groupBy(F.col("id").alias("set_id")).agg(
            F.sum("links").alias("links")
        )
        return members.join(
            allow_skew_join(degrees.join(roots, "set_id", "left")), "set_id", "left"
        ).select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "set_id").alias("component_id"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            "n_rows",
        )

    def deduplicate(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep one row with the minimum id per component, preserving all columns. Rows with a null id are kept."""
        components = self.components(documents, id_column, text_column)
        is_canonical = F.col(id_column) == F.col("component_id")
        duplicates = components.filter(~is_canonical | (F.col("n_rows") > 1)).select(
            id_column, is_canonical.alias("is_first")
        )
        duplicates = broadcast_if_fits(materialize(duplicates, "duplicates"))
        repeated_ids = duplicates.filter("is_first")
        unique_rows = documents.join(
            duplicates, documents[id_column] == duplicates[id_column], "anti"
        )
        deduplicated = documents.join(
            repeated_ids, documents[id_column] == repeated_ids[id_column], "semi"
        ).dropDuplicates([id_column])
        return unique_rows.union(deduplicated)

    def _sets(self, texts: DataFrame, share: float) -> DataFrame:
        shingle_fn = functools.partial(
            shingles.shingle_sets, width=self.shingle_words, share=share
        )
        return map_slices(texts, shingle_fn, shingles.SETS_SCHEMA)

    def _screen(
        self,
        texts: DataFrame,
        materialize_interim: Callable[[DataFrame, str], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Return every document with its set id, and the candidate sets that could match another set."""
        share = min(1.0, _SCREEN_MARGIN * max(100 - self.percent, 1) / 100)
        with interim_tables(texts.sparkSession) as materialize_sample:
            sampled_sets = materialize_sample(self._sets(texts, share), "partial-sets")
            members = materialize(_group_identical_sets(sampled_sets), "members")
            duplicate_ids = broadcast_if_fits(
                members.filter(F.col("id") != F.col("set_id")).select("id")
            )
            postings = sampled_sets.join(duplicate_ids, "id", "anti").select(
                "id", F.explode("shingles").alias("shingle")
            )
            singletons = _count_shingle_frequencies(postings).filter(
                F.col("frequency") == 1
            )
            singleton_counts = singletons.groupBy(F.col("leader").alias("id")).agg(
                F.count("*").alias("private")
            )
            representatives = members.filter(
                (F.col("id") == F.col("set_id")) & (F.col("size") > 0)
            )
            can_match = 100 * (
                F.col("size") - F.zeroifnull("private")
            ) >= self.percent * F.col("size")
            # The other texts of a duplicated id inflate its singleton count, so it cannot safely be pruned.
            candidates = representatives.join(singleton_counts, "id", "left").filter(
                can_match | (F.col("n_rows") > 1)
            )
            return members, materialize_interim(
                candidates.select("id", "fingerprint", "copies"), "suspects"
            )

    def _leaders(self, sets: DataFrame) -> DataFrame:
        """Return the leaders of each set's rarest shingles. A shingle's leader is the minimum id that contains it.

        In ascending frequency order, at least ``percent`` percent of each of two matching sets lies at or after
        their first shared shingle. Using its leader as the blocking key, rather than the shingle itself, replicates
        a set to a few groups instead of one per rare shingle.
        """
        postings = sets.select("id", "size", F.explode("shingles").alias("shingle"))
        shared_shingles = allow_skew_join(
            _count_shingle_frequencies(postings).filter(F.col("frequency") > 1)
        )
        shingle_groups = (
            postings.join(shared_shingles, "shingle")
            .groupBy("id", "size", "frequency", "leader")
            .count()
        )
        suffix_size = F.sum("count").over(
            Window.partitionBy("id").orderBy(F.desc("frequency"), F.desc("leader"))
        )
        prefixes = shingle_groups.withColumn("left", suffix_size).filter(
            100 * F.col("left") >= self.percent * F.col("size")
        )
        return prefixes.groupBy("id", "size").agg(
            F.collect_set("leader").alias("leaders")
        )

    def _seats(self, set_leaders: DataFrame) -> DataFrame:
        """Assign each set, per leader, to a block in its own size band and, flagged ``guest``, in the band below."""
        size_band = F.floor(F.log("size") / math.log(_BAND_MARGIN * 100 / self.percent))
        band_assignments = (
            set_leaders.withColumn("leader", F.explode("leaders"))
            .withColumn("guest", F.explode(F.lit([False, True])))
            .withColumn("band", size_band - F.col("guest").cast("int"))
        )
        blocks_needed = F.greatest(
            F.count("*") / self.block_sets, F.sum("size") / self.block_shingles
        )
        has_pair = (F.count("*") > 1) & ~F.bool_and("guest")
        groups = band_assignments.groupBy("leader", "band").agg(
            F.ceil(blocks_needed).alias("blocks"), has_pair.alias("has_pair")
        )
        candidates = band_assignments.join(
            allow_skew_join(groups.filter("has_pair")), ["leader", "band"]
        )
        return candidates.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop(
            "size", "has_pair"
        )

    def _compare(self, block_assignments: DataFrame, sets: DataFrame) -> DataFrame:
        """Compare every pair of blocks within a group, using one tile per pair."""
        replicated = block_assignments.join(sets, "id").withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        tiles = replicated.withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        return tiles.groupBy("leader", "band", "low_block", "high_block").applyInArrow(
            lambda tile: shingles.link_tile(tile, self.percent), shingles.LINKS_SCHEMA
        )


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    """Return one row per id, with the minimum id and the number of ids that have the same non-empty set."""
    canonical_set = F.min(F.struct("fingerprint", "size")).alias("set")
    documents = (
        sets.groupBy("id")
        .agg(canonical_set, F.count("*").alias("n_rows"))
        .select("id", "set.*", "n_rows")
    )
    non_empty = documents.filter(F.col("size") > 0)
    set_groups = non_empty.groupBy("fingerprint").agg(
        F.min("id").alias("set_id"), F.count("*").alias("copies")
    )
    joined = documents.join(allow_skew_join(set_groups), "fingerprint", "left")
    return joined.withColumns(
        {"set_id": F.coalesce("set_id", "id"), "copies": F.coalesce("copies", F.lit(1))}
    )


def _count_shingle_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.min("id").alias("leader")
    )
