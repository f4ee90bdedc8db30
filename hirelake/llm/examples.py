"""Synthetic training examples for bootstrapping models before labelled data is available.

Words are made of random syllables, so a model can learn page structure or the context around a
name without learning anything specific to one language or site.
"""

from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The datasets are small, so more partitions would only add task overhead to every training pass.
_NUM_PARTITIONS = 6


class RandomTextGenerator(Random):
    """A random number generator that also produces synthetic words and sentences."""

    def chance(self, probability: float) -> bool:
        """Return True with the given probability."""
        return self.random() < probability

    def word(self) -> str:
        """Generate a word made of a single vowel or one to four syllables."""
        count = self.choice([0, 1, 1, 2, 2, 3, 3, 4])
        syllables = (
            self.choice("bdfklmnrstv") + self.choice("aeiou") for _ in range(count)
        )
        return "".join(syllables) or self.choice("aeiou")

    def phrase(self, min_words: int = 1, max_words: int = 3) -> str:
        """Generate a phrase with the first word capitalized."""
        return " ".join(
            self.word() for _ in range(self.randint(min_words, max_words))
        ).capitalize()

    def sentences(self, min_count: int = 1, max_count: int = 1) -> str:
        """Generate ``min_count`` to ``max_count`` sentences of widely varying length."""

        def generate_sentence() -> str:
            num_words = 1 + int(self.expovariate(1 / 12))
            words = (self.word() + "," * self.chance(0.07) for _ in range(num_words))
            return " ".join(words).rstrip(",").capitalize() + self.choice("........?!")

        return " ".join(
            generate_sentence() for _ in range(self.randint(min_count, max_count))
        )


def generate_examples(
    spark: SparkSession,
    make_row: Callable[[int], dict],
    num_rows: int,
    schema: str,
    seed: int = 0,
) -> DataFrame:
    """Generate ``num_rows`` rows by calling ``make_row`` on consecutive integers from ``seed``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(make_row, batch["id"].to_pylist())), arrow_schema
            )

    return spark.range(seed, seed + num_rows, numPartitions=_NUM_PARTITIONS).mapInArrow(
        generate_batches, schema
    )
