"""Train the quality model on labelled documents and use it to score text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import to_column, apply_text_udf
from hirelake.llm.quality.boosting import (
    NUM_BINS,
    Terms,
    fit_boosted_terms,
    log_odds,
    sigmoid,
)
from hirelake.llm.quality.features import text_statistics

FEATURES = tuple(text_statistics([""]))
MAX_TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class QualityModel:
    """Additive classifier with bin edges for each of ``FEATURES`` and log-odds tables over the bins."""

    edges: list[np.ndarray]
    terms: Terms

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        doc_id: str = "doc_id",
        text: ColumnOrName = "text",
        label: ColumnOrName = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
        interactions: int = 6,
    ) -> "QualityModel":
        """Train on documents whose id is labelled 1 (high quality) or 0 in ``labels``.

        At most ``max_rows`` documents are sampled by id hash. Only their ids and labels are
        broadcast, and text is reduced to features before collection; no text is shuffled. Null ids
        and other label values are ignored, and conflicting labels for an id resolve to 0. With no
        labelled documents, the model scores every text 0.5.
        """
        texts_df = docs.select(col(doc_id).alias("id"), to_column(text).alias("text"))
        labels_df = labels.select(
            col(doc_id).alias("id"), to_column(label).cast("int").alias("label")
        )
        sample_df = (
            labels_df.filter("label IN (0, 1)")
            .groupBy("id")
            .agg(F.min("label").alias("label"))
            .join(texts_df.select("id").distinct(), "id", "semi")
            .orderBy(xxhash64("id"))
            .limit(max_rows)
        )
        schema = f"struct<{', '.join(f'{name} double' for name in FEATURES)}>"
        training_table = (
            texts_df.join(broadcast(sample_df), "id")
            .withColumn("statistics", apply_text_udf(text_statistics, schema, "text"))
            .select(xxhash64("id").alias("draw"), "label", "statistics.*")
            .distinct()
            .orderBy("draw", *FEATURES)
            .limit(max_rows)
            .toArrow()
        )
        feature_values = [training_table[name].to_numpy() for name in FEATURES]
        edges = [_bin_edges(column) for column in feature_values]
        return cls(
            edges,
            fit_boosted_terms(
                _assign_bins(edges, feature_values),
                training_table["label"].to_numpy(),
                interactions,
            ),
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is high quality, based only on its content.

        Null is scored as empty text, and texts are never truncated. Rows are processed
        independently, so duplicate rows get identical scores and empty input produces empty output.
        """

        def score_batch(texts: list[str]) -> np.ndarray:
            bins = _assign_bins(self.edges, list(text_statistics(texts).values()))
            return sigmoid(log_odds(self.terms, bins))

        return apply_text_udf(score_batch, "double", text)

    def influence(self) -> dict[tuple[str, ...], float]:
        """Return the importance (log-odds range) of each feature or feature pair, highest first."""
        importances = {
            tuple(FEATURES[feature] for feature in features): float(np.ptp(table))
            for features, table in self.terms.items()
            if features
        }
        return dict(sorted(importances.items(), key=lambda term: -term[1]))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile and equal-width bin edges so that gaps between clusters also get an edge."""
    if not len(values):
        return values
    quantiles = np.quantile(values, np.linspace(0, 1, NUM_BINS // 2 + 2)[1:-1])
    uniform_edges = np.linspace(*np.quantile(values, [0.01, 0.99]), NUM_BINS // 2 - 1)
    return np.union1d(quantiles, uniform_edges)


def _assign_bins(
    edges: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> np.ndarray:
    return np.array(
        [np.searchsorted(*pair) for pair in zip(edges, values, strict=True)]
    )
