"""Language identification for multilingual texts (Lui et al., 2014).

Spark counts hashed character n-grams per language over all labelled texts. These counts give each
word a likelihood per language, and expectation-maximisation (EM) estimates each language's share of
the text. The mixture is then refitted with only the top one, two, ... languages, and the set with
the highest likelihood after a penalty for each additional language is selected.

Some language always scores highest, even if the model was not trained on the text's language. Each
word is therefore also compared with an unknown language that has a uniform n-gram distribution.
Words that fit it better, such as those in an unseen script, count towards no language's share.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.frames import collect_bounded
from hirelake.functions import ColumnOrName
from hirelake.llm.batches import (
    CHUNK_BYTES,
    iter_text_chunks,
    to_column,
    to_list_array,
    apply_text_udf,
    sanitize_utf8,
)
from hirelake.llm.characters import MARK, UPPER, CharacterBatch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# The model is shipped to every task. It takes 1 MiB per language, plus 1 MiB for the unknown one.
HASH_BITS = 18
MAX_LANGUAGES = 128

# Weights for smoothing each language's n-gram and word likelihoods towards the cross-language mean.
# The second prevents a name or loanword from being treated as proof of another language.
_NGRAM_SMOOTHING = 0.01
_LOANWORD_RATE = 0.02

# Likelihood ratio of an unseen n-gram under the unknown language. It is too small to outweigh
# known characters, so new words and names in a known script are not classified as unknown.
_UNSEEN_ODDS = 10

_EM_ITERATIONS = 8
_EM_REFIT_ITERATIONS = 3
_RESULT_SCHEMA = "struct<lang string, score double, mixture array<struct<lang string, share double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios by n-gram hash and language, relative to the cross-language mean.

    The last column holds the ratios for the unknown language.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text: ColumnOrName = "text", lang: ColumnOrName = "lang"
    ) -> "LanguageModel":
        """Train on the full text of every labelled row. Duplicate rows are counted each time.

        Counts are pre-aggregated within each task, so only one small table per task is shuffled.
        """
        labelled_df = docs.select(
            to_column(lang).cast("string").alias("lang"),
            sanitize_utf8(text).alias("text"),
        ).filter("lang IS NOT NULL")
        collect_bounded(
            labelled_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        counts = (
            labelled_df.mapInArrow(_count_ngrams, "lang string, ngram bigint, n bigint")
            .groupBy("lang", "ngram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = pc.unique(counts["lang"]).sort()
        frequencies = np.zeros((1 << HASH_BITS, len(languages)))
        indices = (
            counts["ngram"].to_numpy(),
            pc.index_in(counts["lang"], languages).to_numpy(),
        )
        frequencies[indices] = counts["n"]
        frequencies /= frequencies.sum(axis=0)
        average = frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
        ratios = np.divide(
            frequencies, average, out=np.ones_like(frequencies), where=average > 0
        )
        smoothed = ratios + _NGRAM_SMOOTHING * (1 - ratios)
        unknown = np.where(
            average > 0, 1 / np.maximum(average * len(average), 1), _UNSEEN_ODDS
        )
        log_ratios = np.log(np.hstack([smoothed, unknown])).astype(np.float32)
        return cls(tuple(languages.to_pylist()), log_ratios)

    def identify(
        self, text: ColumnOrName, max_languages: int | None = None, penalty: float = 2.0
    ) -> Column:
        """Return a struct of the primary ``lang``, a ``score`` from 0 to 1, and the ``mixture``.

        The mixture lists languages with their share of the words, in descending order. It can
        include every language in the model unless limited by ``max_languages``.

        Each additional language must improve the log-likelihood by ``penalty`` times the log of the
        word count. The score is the primary language's share or, for a monolingual text, its
        posterior probability. Ties go to the language that sorts first. Unknown words reduce the
        shares and score proportionally, so a text in an unseen script scores near 0.

        Null texts and texts without letters return ``und`` with score 0, as do all texts if the
        model is empty. Texts are never truncated. Rows are processed independently, so duplicate
        rows get identical results and empty input gives empty output.
        """
        limit = len(self.languages) if max_languages is None else max_languages
        infer = partial(self._infer, max_languages=limit, penalty=penalty)
        chunk_bytes = CHUNK_BYTES // max(len(self.languages), 1)
        return apply_text_udf(infer, _RESULT_SCHEMA, text, chunk_bytes=chunk_bytes)

    def _infer(self, texts: Sequence[str], max_languages: int, penalty: float) -> dict:
        characters = CharacterBatch(texts)
        letters, word_starts, text_indices = _words(characters)
        shares = np.zeros((len(texts), len(self.languages)))
        scores = np.zeros(len(texts))
        known_fraction = np.zeros(len(texts))
        if self.languages and len(text_indices):
            char_scores = sum(
                self.log_ratios.take(hashes, axis=0)
                for hashes in _ngram_hashes(letters)
            )
            word_scores = np.add.reduceat(
                np.ascontiguousarray(char_scores.T), word_starts, axis=1
            )
            word_scores /= MAX_NGRAM_LENGTH
            word_probs = _softmax(word_scores[:-1])
            likelihoods = word_probs + _LOANWORD_RATE * (
                1 / len(word_probs) - word_probs
            )
            rows, word_counts = np.unique(text_indices, return_counts=True)
            shares[rows], scores[rows] = _select_languages(
                likelihoods, word_counts, max_languages, penalty
            )
            known_probs, _ = _softmax(
                np.stack([word_scores[:-1].max(axis=0), word_scores[-1]])
            )
            known_fraction[rows] = (
                np.bincount(text_indices, known_probs)[rows] / word_counts
            )

        rows, lang_indices = np.nonzero(shares)
        order = np.lexsort((-shares[rows, lang_indices], rows))
        rows = rows[order]
        lang_indices = lang_indices[order]
        labels = pa.array([*self.languages, UNDETERMINED])
        primary = np.full(len(texts), len(self.languages))
        identified_rows, top_indices = np.unique(rows, return_index=True)
        primary[identified_rows] = lang_indices[top_indices]
        components = pa.StructArray.from_arrays(
            [
                labels.take(lang_indices),
                shares[rows, lang_indices] * known_fraction[rows],
            ],
            ["lang", "share"],
        )
        mixture = to_list_array(components, rows, len(texts))
        return {
            "lang": labels.take(primary),
            "score": (scores * known_fraction).clip(0, 1),
            "mixture": mixture,
        }


def _words(characters: CharacterBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower-cased, zero-terminated words, their start offsets and their text indices."""
    has_letter = characters.per_text(characters.kinds <= UPPER) > 0
    in_word = (characters.kinds <= MARK) & np.repeat(has_letter, characters.lengths + 1)
    prev_in_word = np.roll(in_word, 1)
    keep_mask = in_word | prev_in_word
    is_start = in_word & ~prev_in_word
    text_indices = characters.text_of(np.flatnonzero(is_start))
    return (
        (characters.folded * in_word)[keep_mask],
        np.flatnonzero(is_start[keep_mask]),
        text_indices,
    )


def _ngram_hashes(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the hash of the n-gram ending at each position. N-grams never span words."""
    within_word = np.roll(letters, 1) != 0
    hashes = np.zeros_like(letters)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            np.roll(hashes, 1) * within_word + letters + (length << 21)
        ) * 0x9E3779B1
        hashes ^= hashes >> 15
        yield hashes >> 32 - HASH_BITS


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << HASH_BITS, np.int64))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for (texts,) in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for hashes in _ngram_hashes(_words(CharacterBatch(texts))[0]):
                    counts[lang] += np.bincount(hashes, minlength=1 << HASH_BITS)
    for lang, lang_counts in counts.items():
        seen = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(seen)), "ngram": seen, "n": lang_counts[seen]}
        )


def _select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, max_languages: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages by penalised likelihood and return its shares and score."""
    starts = np.cumsum(word_counts) - word_counts
    mono_loglik = np.add.reduceat(np.log(likelihoods), starts, axis=1, dtype=float)
    best_shares = np.eye(len(mono_loglik))[mono_loglik.argmax(axis=0)]
    best_loglik = mono_loglik.max(axis=0)
    scores = _softmax(mono_loglik).max(axis=0)

    full_shares, full_loglik = _fit_mixture_em(
        likelihoods, word_counts, np.ones_like(mono_loglik, np.float32), _EM_ITERATIONS
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    # Jensen's inequality gives an upper bound on the log-likelihood of any mixture. Stop refitting
    # a text once even that bound cannot offset the penalty for another language.
    mixture_probs = (likelihoods * np.repeat(full_shares, word_counts, axis=1)).sum(
        axis=0
    )
    gradients = np.add.reduceat(
        likelihoods / mixture_probs, starts, axis=1, dtype=float
    )
    upper_bound = full_loglik + word_counts * np.log(
        gradients.max(axis=0) / word_counts
    )
    for k in range(2, min(max_languages, len(mono_loglik)) + 1):
        penalties = penalty * (k - 1) * np.log1p(word_counts)
        can_improve = upper_bound - penalties > best_loglik
        if not can_improve.any():
            break
        rows = np.flatnonzero(can_improve)
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        shares, loglik = _fit_mixture_em(
            active_likelihoods,
            word_counts[rows],
            (full_shares * (ranks < k))[:, rows],
            _EM_REFIT_ITERATIONS,
        )
        loglik -= penalties[rows]
        improved = loglik > best_loglik[rows]
        rows = rows[improved]
        best_loglik[rows], best_shares[rows] = loglik[improved], shares.T[improved]
        scores[rows] = shares.max(axis=0)[improved]
    return best_shares, scores


def _fit_mixture_em(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    weights: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from the initial ``weights`` and return each text's shares and log-likelihood."""
    starts = np.cumsum(word_counts) - word_counts
    shares = weights / weights.sum(axis=0)
    for _ in range(iterations):
        joint = likelihoods * np.repeat(shares, word_counts, axis=1)
        expected_counts = np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1)
        shares = expected_counts / expected_counts.sum(axis=0)
    mixture_probs = (likelihoods * np.repeat(shares, word_counts, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(mixture_probs), starts, dtype=float)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)
