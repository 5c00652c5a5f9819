"""An MLlib random forest exported to NumPy arrays, so rows can be scored in the Python task that produces them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees in flat arrays. Leaves point to themselves, so every traversal can run ``depth`` steps."""

    depth: int
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    shares: np.ndarray
    """The fraction of training rows at each node that belong to class 1."""

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        num_trees: int = 40,
        max_depth: int = 10,
        seed: int = 0,
    ) -> Forest:
        """Train on a non-empty DataFrame with a numeric ``features`` array and a 0/1 ``label``."""
        spark = train_df.sparkSession
        vectors_df = train_df.select(
            array_to_vector(F.col("features")).alias("features"), "label"
        )
        model_path = new_scratch_path(spark, "forest")
        RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed).fit(
            vectors_df
        ).save(model_path)
        class_counts = F.col("nodeData.impurityStats")
        positives = F.zeroifnull(F.get(class_counts, 1))
        nodes_df = spark.read.parquet(f"{model_path}/data").select(
            "treeID",
            *(
                f"nodeData.{name}"
                for name in ("id", "leftChild", "rightChild", "split.featureIndex")
            ),
            F.zeroifnull(F.get("nodeData.split.leftCategoriesOrThreshold", 0)).alias(
                "threshold"
            ),
            F.zeroifnull(F.try_divide(positives, class_counts[0] + positives)).alias(
                "share"
            ),
        )
        nodes = nodes_df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        _, node_ids, lefts, rights, features, thresholds, probs = (
            column.to_numpy() for column in nodes.columns
        )
        indices = np.arange(len(node_ids))
        lefts, rights = (
            np.where(child < 0, indices, indices - node_ids + child)
            for child in (lefts, rights)
        )
        return cls(
            max_depth,
            np.flatnonzero(node_ids == 0),
            np.maximum(features, 0),
            thresholds,
            lefts,
            rights,
            probs,
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each feature row, averaged over all trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                <= self.thresholds[nodes]
            )
            nodes = np.where(goes_left, self.lefts[nodes], self.rights[nodes])
        return self.shares[nodes].mean(axis=1)
