"""Score a fitted random forest at smaller maximum depths without retraining.

Trees grow greedily, level by level, so truncating a deep tree gives the same tree as training with a smaller maximum
depth. MLlib computes each row's full-depth leaf once. A lookup table, whose size is bounded by the forest's
hyperparameters, then maps that leaf to its ancestor's class probabilities at each smaller depth.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import ArrayType

from chainsieve.ml.batch_math import compute_fraud_probability, to_list_array, to_matrix
from chainsieve.schemas import DOUBLE, INT, build_schema
from chainsieve.sources.workspace import new_transient_folder, transient_results

# The required subset of MLlib's saved node schema. MLlib numbers both nodes and leaves in pre-order within each tree.
_SAVED_NODE_SCHEMA = build_schema(
    treeID=INT,
    nodeData=build_schema(
        id=INT,
        leftChild=INT,
        rightChild=INT,
        impurityStats=ArrayType(DOUBLE),
        prediction=DOUBLE,
    ),
)
_LEAF_ONLY_PARAMS = {
    "leafCol": "_leaves",
    "rawPredictionCol": "",
    "probabilityCol": "",
    "predictionCol": "",
}


class Nodes(NamedTuple):
    """A forest's nodes, indexed across all trees. A leaf's ``children`` are -1; ``votes`` are class probabilities."""

    roots: np.ndarray
    children: np.ndarray
    votes: np.ndarray
    predictions: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, forest: RandomForestClassificationModel
    ) -> "Nodes":
        """Save the forest and read its nodes back, since Python can only access them in the saved model."""
        with transient_results(spark):
            temp_dir = new_transient_folder(spark, "forest")
            forest.save(temp_dir)
            node_table = (
                spark.read.schema(_SAVED_NODE_SCHEMA)
                .parquet(f"{temp_dir}/data")
                .select("treeID", "nodeData.*")
                .toArrow()
            )
        node_table = node_table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        roots = np.flatnonzero(node_table["id"].to_numpy() == 0)
        weights = to_matrix(node_table["impurityStats"])
        local_children = np.column_stack(
            [node_table["leftChild"], node_table["rightChild"]]
        )
        children = np.where(
            local_children < 0,
            -1,
            local_children + roots[node_table["treeID"].to_numpy(), None],
        )
        totals = weights.sum(axis=1, keepdims=True)
        return cls(
            roots,
            children,
            weights / np.where(totals > 0, totals, 1),
            node_table["prediction"].to_numpy(),
        )

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.children[:, 0] < 0)

    def voters(self, depth: int) -> np.ndarray:
        """Return the index of the node that replaces each leaf when the trees are truncated at ``depth``.

        As in MLlib training, sibling leaves with the same prediction are merged into their parent, which inherits it.
        """
        levels = self._inner_levels()
        predictions = self.predictions.copy()
        is_leaf = self.children[:, 0] < 0
        for level, parents in reversed(list(enumerate(levels))):
            children = self.children[parents]
            left, right = (
                self.votes[children].argmax(axis=2)
                if level + 1 == depth
                else predictions[children]
            ).T
            is_leaf[parents] = (level >= depth) | (
                is_leaf[children].all(axis=1) & (left == right)
            )
            predictions[parents] = left
        replacements = np.arange(len(is_leaf))
        for parents in levels:
            collapsed = parents[is_leaf[parents]]
            replacements[self.children[collapsed]] = replacements[collapsed, None]
        return replacements[self.leaves]

    def _inner_levels(self) -> list[np.ndarray]:
        levels, nodes = [], self.roots
        while len(parents := nodes[self.children[nodes, 0] >= 0]):
            levels.append(parents)
            nodes = self.children[parents].ravel()
        return levels


def score_at_depths(
    forest: RandomForestClassificationModel, df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Add ``confidences``, the fraud probability at each maximum depth. ``df`` must have the forest's features column."""
    if max(depths) > forest.getMaxDepth():
        raise ValueError(
            f"A forest grown to depth {forest.getMaxDepth()} holds none of depth {max(depths)}"
        )
    nodes = Nodes.of(df.sparkSession, forest)
    leaf_offsets = nodes.leaves.searchsorted(nodes.roots)
    votes = np.stack([nodes.votes[nodes.voters(depth)] for depth in depths], axis=1)

    @arrow_udf("array<double>")
    def compute_confidences(leaves: pa.Array) -> pa.Array:
        return to_list_array(
            compute_fraud_probability(
                to_matrix(leaves).astype(np.int64) + leaf_offsets, votes
            )
        )

    leaves_df = forest.transform(
        df, {forest.getParam(param): name for param, name in _LEAF_ONLY_PARAMS.items()}
    )
    return leaves_df.withColumn(
        "confidences", compute_confidences(vector_to_array(col("_leaves")))
    ).drop("_leaves")
