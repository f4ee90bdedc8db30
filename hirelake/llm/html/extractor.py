"""Train gradient-boosted trees on DOM nodes and decode their scores into a page's main text.

The model scores how likely each node is to contain main text. Per-node predictions can conflict,
so each page is decoded jointly. The decoder maximizes the total log-odds subject to two
constraints: a selected node has a selected parent, and a selected element has a selected child.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import iter_text_chunks, apply_text_udf, sanitize_utf8
from hirelake.llm.examples import generate_examples
from hirelake.llm.html.dom import Nodes
from hirelake.llm.html.features import feature_matrix
from hirelake.llm.html.layouts import generate_page
from hirelake.sources.scratch import materialize, release, scratch_folder

DEFAULT_TRAINING_PAGES = 6_000
MAX_TRAINING_NODES = 90_000
NUM_TREES = 20
MAX_DEPTH = 7
LEARNING_RATE = 0.4


@dataclass(frozen=True)
class _Tree:
    """A regression tree stored as arrays indexed by node. A leaf's children both point to it."""

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        columns = np.arange(matrix.shape[1])
        node_ids = np.zeros_like(columns)
        while True:
            go_right = (
                matrix.take(self.features[node_ids] * len(columns) + columns)
                > self.thresholds[node_ids]
            )
            node_ids, prev_node_ids = (
                self.children.take(2 * node_ids + go_right),
                node_ids,
            )
            if np.array_equal(node_ids, prev_node_ids):
                return self.log_odds[node_ids]


@dataclass(frozen=True)
class Extractor:
    """An MLlib-trained tree ensemble, stored as arrays so one task can parse and score a page."""

    trees: tuple[_Tree, ...]

    @classmethod
    def fit(
        cls,
        pages_df: DataFrame,
        model_path: str,
        html: ColumnOrName = "html",
        main_text: ColumnOrName = "main_text",
        trees: int = NUM_TREES,
        max_nodes: int = MAX_TRAINING_NODES,
    ) -> "Extractor":
        """Train on pages labelled with their main text and save the model to a new directory.

        Training uses a sample of about ``max_nodes`` nodes. Nodes within a page are highly
        correlated, so a few nodes from many pages are more informative than all nodes from a few.
        """
        labelled_df = pages_df.select(
            sanitize_utf8(html).alias("html"), sanitize_utf8(main_text).alias("main")
        )
        nodes_df = materialize(
            labelled_df.mapInArrow(_label_nodes, "features array<float>, label float")
        )
        sample_df = nodes_df.sample(
            max_nodes / max(nodes_df.count(), max_nodes), seed=0
        )
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=MAX_DEPTH,
            stepSize=LEARNING_RATE,
            minInstancesPerNode=20,
            featureSubsetStrategy="0.6",
            seed=0,
        )
        classifier.fit(
            sample_df.withColumn("features", array_to_vector("features"))
        ).save(model_path)
        release(nodes_df)
        return cls.load(pages_df.sparkSession, model_path)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "Extractor":
        """Load a model saved by ``fit``."""
        weights_df = spark.read.parquet(f"{model_path}/treesMetadata").toDF(
            "tree", "metadata", "weight"
        )
        nodes_df = spark.read.parquet(f"{model_path}/data").selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "greatest(nodeData.split.featureIndex, 0L) AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "greatest(nodeData.leftChild, nodeData.id, 0L) AS left",
            "greatest(nodeData.rightChild, nodeData.id, 0L) AS right",
            "nodeData.prediction",
        )
        nodes_pdf = (
            nodes_df.join(weights_df.drop("metadata"), "tree").toArrow().to_pandas()
        )
        return cls(
            tuple(
                _Tree(
                    tree["feature"].to_numpy(),
                    tree["threshold"].to_numpy(),
                    tree[["left", "right"]].to_numpy().ravel(),
                    # MLlib's margin is half the log-odds.
                    2 * (tree["weight"] * tree["prediction"]).to_numpy(),
                )
                for _, tree in nodes_pdf.sort_values("id").groupby("tree")
            )
        )

    def main_text(self, html: ColumnOrName) -> Column:
        """Extract a page's main text, removing boilerplate such as menus, ads, forms and comments.

        Character references are decoded, whitespace within a block is collapsed, and blocks are
        joined in document order with a blank line. Null HTML and pages without main text return an
        empty string. There is no limit on page length or depth, and malformed markup never raises.
        Nodes scoring exactly zero log-odds are dropped. Rows are processed independently, so
        duplicate rows get identical results and an empty input produces an empty output.
        """
        trees = self.trees

        def extract(pages: list[str]) -> list[str]:
            nodes = Nodes(pages)
            matrix = feature_matrix(nodes)
            keep_mask = decode(nodes, sum(tree.apply(matrix) for tree in trees))
            texts = [
                text if keep else ""
                for text, keep in zip(nodes.texts, keep_mask, strict=True)
            ]
            return [
                "\n\n".join(filter(None, texts[root : nodes.ends[root]]))
                for root in nodes.roots
            ]

        return apply_text_udf(extract, "string", html)


def example_pages(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate synthetic pages with ``html`` and ``main_text`` columns."""
    return generate_examples(
        spark, generate_page, count, "html string, main_text string", seed
    )


@cache
def standard_extractor(spark: SparkSession) -> Extractor:
    """Return an extractor trained once per session on synthetic pages; needs no labelled data."""
    return Extractor.fit(
        example_pages(spark, DEFAULT_TRAINING_PAGES), scratch_folder(spark, "extractor")
    )


def decode(nodes: Nodes, log_odds: np.ndarray) -> list[bool]:
    """Return the node mask that maximizes total log-odds under the parent-child constraints."""
    num_nodes = len(nodes.parents)
    gains = log_odds.tolist()
    # The extra last slot is a sentinel for the roots' parent (index -1).
    positive_gain_sum = [0.0] * (num_nodes + 1)
    best_gain = [-np.inf] * (num_nodes + 1)
    best_child = [-1] * (num_nodes + 1)
    for node in reversed(range(num_nodes)):
        if not nodes.texts[node]:
            gains[node] += positive_gain_sum[node] or best_gain[node]
        parent, gain = nodes.parents[node], gains[node]
        if gain > 0:
            positive_gain_sum[parent] += gain
        if gain >= best_gain[parent]:
            best_gain[parent], best_child[parent] = gain, node

    keep_mask: list[bool] = []
    for node, parent in enumerate(nodes.parents):
        has_positive_gain = gains[node] > 0
        keep_mask.append(
            has_positive_gain
            if parent < 0
            else keep_mask[parent] and (has_positive_gain or best_child[parent] == node)
        )
    return keep_mask


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield features for each node containing text, labelled 1 if it contains a main text block."""
    for batch in batches:
        for pages, main_texts in iter_text_chunks(batch["html"], batch["main"]):
            nodes, is_main = Nodes(pages), [False]
            for root, main_text in zip(nodes.roots, main_texts, strict=True):
                main_blocks = {
                    " ".join(block.split()) for block in main_text.split("\n\n")
                } - {""}
                is_main += [
                    text in main_blocks for text in nodes.texts[root : nodes.ends[root]]
                ]
            main_prefix_sum = np.cumsum(is_main)
            text_prefix_sum = np.cumsum([0, *map(bool, nodes.texts)])
            has_text = text_prefix_sum[nodes.ends] > text_prefix_sum[:-1]
            labels = main_prefix_sum[nodes.ends] > main_prefix_sum[:-1]
            feature_rows = feature_matrix(nodes).T[has_text]
            offsets = np.arange(len(feature_rows) + 1) * feature_rows.shape[1]
            features = pa.ListArray.from_arrays(offsets, feature_rows.ravel())
            yield pa.record_batch(
                {"features": features, "label": labels[has_text].astype("f4")}
            )
