"""Train a PII tagger and use it to detect or redact PII in text."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when, xxhash64

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import to_column, apply_text_udf, sanitize_utf8
from hirelake.llm.examples import generate_examples
from hirelake.llm.pii.field import Field
from hirelake.llm.pii.passages import generate_passage
from hirelake.llm.pii.patterns import PII_KINDS, Span, find_pattern_spans
from hirelake.llm.pii.tokens import EDGE_KINDS, CandidateTokens

MAX_TRAINING_PASSAGES = 3_000

# A mention that reaches this probability from local context alone is labelled as PII, even if
# other occurrences without cues would outweigh it in joint decoding.
HIGH_CONFIDENCE_THRESHOLD = 0.9

_SPAN_SCHEMA = "kind string, start int, end int"


@dataclass(frozen=True)
class Tagger:
    """PII tagger that combines pattern matching with a conditional random field (CRF).

    The CRF labels all tokens of a text jointly, with pattern matches held fixed. Mentions that
    reach ``HIGH_CONFIDENCE_THRESHOLD`` from local context alone are also labelled, and labels are
    then propagated to repeated tokens. A name or long number detected once is therefore detected
    throughout the text. Words without an uppercase letter or digit are the exception: they are
    candidates only after a cue word followed by ``:`` or ``=``.

    Null is treated as empty text, texts are never truncated, and ties leave a token unlabelled.
    Rows are processed independently, so duplicate rows get identical results and empty input
    produces empty output.
    """

    field: Field

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        text: ColumnOrName = "text",
        spans: ColumnOrName = "spans",
        max_rows: int = MAX_TRAINING_PASSAGES,
    ) -> "Tagger":
        """Train on at most ``max_rows`` short passages, sampled by hash.

        ``spans`` lists the ``kind``, ``start`` and ``end`` of all PII in each passage; null means
        no PII. With no training passages, the tagger returns only pattern matches.
        """
        labelled_df = passages.select(
            sanitize_utf8(text).alias("text"), to_column(spans).alias("spans")
        )
        sample_rows = labelled_df.orderBy(xxhash64("text")).limit(max_rows).collect()
        tokens = CandidateTokens([row.text for row in sample_rows])
        gold_spans = [
            [Span(span.kind, span.start, span.end) for span in row.spans or ()]
            for row in sample_rows
        ]
        weight_shape = len(PII_KINDS) + 1, tokens.feature_count
        return cls(
            Field.fit(
                tokens.features, tokens.edges, tokens.labels(gold_spans), weight_shape
            )
        )

    def spans(self, text: ColumnOrName) -> Column:
        """Return the ``kind``, ``start``, ``end`` and ``by_pattern`` flag of each detected span.

        Offsets are in code points and the end is exclusive. Spans are sorted by start, then by
        ``PII_KINDS`` order. Matches of different patterns may overlap; the CRF adds only tokens
        that no pattern matched.
        """
        return apply_text_udf(
            self.find, f"array<struct<{_SPAN_SCHEMA}, by_pattern boolean>>", text
        )

    def redact(self, text: ColumnOrName) -> Column:
        """Replace each detected span with its kind, such as ``[EMAIL]``. Nulls are preserved."""
        redacted = apply_text_udf(
            lambda texts: list(map(_replace, texts, self.find(texts))), "string", text
        )
        return when(to_column(text).isNotNull(), redacted)

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans for each text in a batch."""
        spans_by_text = [find_pattern_spans(text) for text in texts]
        tokens = CandidateTokens(texts)
        pattern_labels = tokens.labels(spans_by_text)
        joint_labels = self.field.decode(tokens.features, tokens.edges, pattern_labels)
        local_marginals = self.field.marginals(
            tokens.lone_features, tokens.lone_edges, pattern_labels
        )
        confident_labels = local_marginals.argmax(axis=0) * (
            local_marginals.max(axis=0) >= HIGH_CONFIDENCE_THRESHOLD
        )
        # Don't propagate email matches: a word inside an address is not an address elsewhere.
        labels = np.where(joint_labels > 0, joint_labels, confident_labels) * (
            pattern_labels != PII_KINDS.index("email") + 1
        )
        new_labels = tokens.carry(labels) * (pattern_labels == 0)

        left, right = tokens.edges[EDGE_KINDS.index("adjacent")]
        continues_span = np.zeros(len(new_labels) + 1, bool)
        continues_span[right] = new_labels[left] == new_labels[right]
        first_tokens = np.flatnonzero((new_labels > 0) & ~continues_span[:-1])
        last_tokens = np.flatnonzero((new_labels > 0) & ~continues_span[1:])
        for first, last in zip(first_tokens, last_tokens, strict=True):
            text_idx = tokens.owners[first]
            offset = tokens.characters.starts[text_idx]
            start = int(tokens.starts[first] - offset)
            end = int(tokens.ends[last] - offset)
            prefixes = ("+", "(") if ")" in texts[text_idx][start:end] else "+"
            start -= texts[text_idx].endswith(prefixes, 0, start)
            spans_by_text[text_idx].append(
                Span(PII_KINDS[new_labels[first] - 1], start, end, by_pattern=False)
            )
        return [
            sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))
            for spans in spans_by_text
        ]


def example_passages(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate synthetic passages with ``text`` and ``spans`` columns."""
    schema = f"text string, spans array<struct<{_SPAN_SCHEMA}>>"
    return generate_examples(spark, generate_passage, count, schema, seed)


@cache
def standard_tagger(spark: SparkSession) -> Tagger:
    """Return a tagger trained once per session on synthetic passages; needs no labelled data."""
    return Tagger.fit(example_passages(spark, MAX_TRAINING_PASSAGES))


def _replace(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with placeholders, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
