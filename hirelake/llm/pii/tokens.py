"""Extract candidate PII tokens, their features, and the graph edges between them."""

import re
from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest

from hirelake.llm.characters import (
    DIGIT,
    UPPER,
    CharacterBatch,
    segment_positions,
    mix64,
)
from hirelake.llm.pii.patterns import (
    PII_KINDS,
    Span,
    extract_digits,
    find_pattern_spans,
)

# Context words that indicate the type of nearby tokens, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof herr herrn frau mme mlle monsieur madame sr sra señor señora",
    "greeting": "dear hello sincerely regards signed hallo liebe lieber bonjour estimado estimada",
    "name": "name surname patient applicant heiße heißt nom appelle nombre llamo llama",
    "phone": "tel phone telephone mobile fax call whatsapp telefon téléphone teléfono móvil",
    "card": "card visa mastercard amex kreditkarte carte tarjeta",
    "account": "account iban ssn passport konto reisepass compte passeport cuenta pasaporte dni",
    "secret": "password passwd pwd secret token key apikey bearer passwort passe contraseña",
    "impersonal": """
        version order invoice isbn page chapter figure commit checksum sha md5 build serial sku
        tracking license licence inc ltd gmbh street university
    """,
}

# Classes of separators between tokens. If a gap contains several, the last class listed applies.
SEPARATOR_CLASSES = {
    "space": " ",
    "bracket": "()+-",
    "other": "",
    "comma": ",;",
    "stop": ".?!",
    "assign": ":=",
}
_TIGHT = 1
_OTHER = 2
_NEW_LINE = len(SEPARATOR_CLASSES)

LOWER_CASE, CAPITALISED, INITIAL, CAPITALS, MIXED_CASE, _FIRST_NUMBER = range(6)
_DIGIT_COUNT_BIN_EDGES = (3, 4, 5, 7, 9, 10, 14, 20)
_CODE_LENGTH_BIN_EDGES = (6, 12, 20, 32)
_MENTION_BIN_EDGES = (2, 3, 4, 6, 9)
_FIRST_CODE_SHAPE = _FIRST_NUMBER + 2 * (len(_DIGIT_COUNT_BIN_EDGES) + 1)
_NUM_SHAPES = _FIRST_CODE_SHAPE + 3 * (len(_CODE_LENGTH_BIN_EDGES) + 1)
_NUM_CUE_KINDS = len(CUES) + 1

# High-precision formats: well-known access key prefixes, IBANs and social security numbers.
_FORMAT_PATTERNS = (
    re.compile(r"(?:AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)[\w-]{16,}"),
    re.compile(r"[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,26}|[0-9]{3}-[0-9]{2}-[0-9]{4}"),
)
_JOINERS = "-._/@"
_SIMILAR_DIGITS = 7

EDGE_KINDS = ("adjacent", "separated", "repeated", "similar")


class CandidateTokens:
    """Candidate PII tokens for a batch of texts.

    A candidate contains an uppercase letter or digit, or follows a cue word and ``:`` or ``=``.
    All other words are treated as non-PII and used only as context.

    ``features`` has one row per feature template, holding each token's index into the weight
    table. ``edges`` holds the edge endpoints for each of ``EDGE_KINDS``. ``lone_features`` and
    ``lone_edges`` are the equivalents computed as if no token were repeated. Offsets index into
    ``characters``.
    """

    def __init__(self, texts: Sequence[str]):
        self.characters = characters = CharacterBatch(texts)
        is_alnum = characters.kinds <= DIGIT
        ascii_points = characters.points.clip(max=127)
        is_joiner = _ascii_table({_JOINERS: True}, False)[ascii_points]
        in_token = is_alnum | is_joiner & np.roll(is_alnum, 1) & np.roll(is_alnum, -1)
        starts, ends, keys = characters.runs(in_token)

        def count_per_token(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, starts, dtype=np.int32)

        n_digits = count_per_token(characters.kinds == DIGIT)
        n_joiners = count_per_token(in_token & ~is_alnum)
        shapes = _token_shapes(
            ends - starts - n_joiners,
            count_per_token(characters.kinds == UPPER),
            n_digits,
            n_joiners,
        )
        gap_kinds = {
            chars: kind
            for kind, chars in enumerate([*SEPARATOR_CLASSES.values(), "\n"])
        }
        gaps_after = np.maximum.reduceat(
            _ascii_table(gap_kinds, _OTHER)[ascii_points] * ~in_token, starts
        )
        gaps_before = np.roll(gaps_after, 1)
        cues = _lookup_cues(keys)
        cue_by_word = {word: kind for kind, words in _cue_words() for word in words}
        for idx in np.flatnonzero(n_joiners):
            last_word = re.split(
                f"[{_JOINERS}]", characters.joined[starts[idx] : ends[idx]]
            )[-1]
            cues[idx] = cue_by_word.get(last_word.lower(), 0)

        is_cue_value = (np.roll(cues, 1) > 0) & (
            gaps_before == list(SEPARATOR_CLASSES).index("assign")
        )
        candidates = np.flatnonzero((shapes != LOWER_CASE) | is_cue_value)
        self.starts = starts[candidates]
        self.ends = ends[candidates]
        self.owners = characters.text_of(self.starts)
        first_tokens = np.append(
            np.searchsorted(starts, characters.starts), len(starts)
        )

        def get_neighbour(values: np.ndarray, offset: int) -> np.ndarray:
            indices = candidates + offset
            same_text = (indices >= first_tokens[self.owners]) & (
                indices < first_tokens[self.owners + 1]
            )
            return values.take(indices, mode="clip") * same_text

        format_ids = np.zeros(len(candidates), np.intp)
        for idx in np.flatnonzero(
            (n_digits[candidates] > 0) | (self.ends - self.starts >= 20)
        ):
            token = characters.joined[self.starts[idx] : self.ends[idx]]
            format_ids[idx] = _form(token)
            if n_digits[candidates[idx]] >= _SIMILAR_DIGITS:
                keys[candidates[idx]] = xxh64_intdigest(
                    extract_digits(token)[-_SIMILAR_DIGITS:].encode()
                )
        keys += np.repeat(
            mix64(np.arange(len(texts), dtype=np.uint64)), np.diff(first_tokens)
        )
        is_common_word = _isin_sorted(keys[candidates], keys[shapes == LOWER_CASE]) & (
            shapes[candidates] != LOWER_CASE
        )

        shape = (shapes[candidates], _NUM_SHAPES)
        gap_before = (gaps_before[candidates], _NEW_LINE + 1)
        shape_class = (
            np.digitize(
                shapes[candidates], [CAPITALISED, _FIRST_NUMBER, _FIRST_CODE_SHAPE]
            ),
            4,
        )
        prev_cue = get_neighbour(cues, -1)
        second_prev_cue = get_neighbour(cues, -2)
        nearest_cue = np.where(prev_cue > 0, prev_cue, second_prev_cue)
        # Most mentions of a name lack a cue. Including the mention count as a feature reduces the
        # negative evidence that each of them contributes.
        _, group_ids, mention_counts = np.unique(
            keys[candidates], return_inverse=True, return_counts=True
        )
        is_adjacent_repeat = (get_neighbour(keys, -1) == keys[candidates]) | (
            get_neighbour(keys, 1) == keys[candidates]
        )
        frequency_bins = np.digitize(
            mention_counts[group_ids] * ~(is_common_word | is_adjacent_repeat),
            _MENTION_BIN_EDGES,
        )
        templates = [
            [shape],
            [shape_class, (frequency_bins, len(_MENTION_BIN_EDGES) + 1)],
            [shape_class, (is_adjacent_repeat, 2)],
            [(format_ids, len(PII_KINDS) + len(_FORMAT_PATTERNS) + 1)],
            [(cues[candidates], _NUM_CUE_KINDS)],
            [shape_class, (is_common_word, 2)],
            [shape_class, gap_before],
            [shape_class, (gaps_after[candidates], _NEW_LINE + 1)],
            [
                shape,
                (
                    get_neighbour(shapes, -1) * (gaps_before[candidates] <= _TIGHT),
                    _NUM_SHAPES,
                ),
            ],
            [
                shape,
                (
                    get_neighbour(shapes, 1) * (gaps_after[candidates] <= _TIGHT),
                    _NUM_SHAPES,
                ),
            ],
            [shape_class, (prev_cue, _NUM_CUE_KINDS), gap_before],
            [
                shape_class,
                (prev_cue, _NUM_CUE_KINDS),
                (get_neighbour(shapes, -1) == CAPITALISED, 2),
            ],
            [shape_class, (second_prev_cue, _NUM_CUE_KINDS), gap_before],
            [shape_class, (get_neighbour(cues, -3), _NUM_CUE_KINDS), gap_before],
            [shape_class, (get_neighbour(cues, 1), _NUM_CUE_KINDS)],
            [shape, (nearest_cue, _NUM_CUE_KINDS)],
        ]
        feature_rows, self.feature_count = [], 0
        for template in templates:
            values, cardinalities = zip(*template, strict=True)
            feature_rows.append(
                self.feature_count + np.ravel_multi_index(values, cardinalities)
            )
            self.feature_count += int(np.prod(cardinalities))
        self.features = np.array(feature_rows)
        self.lone_features = np.array(
            [feature_rows[0], feature_rows[1] - frequency_bins, *feature_rows[2:]]
        )

        left = np.flatnonzero(
            (np.diff(candidates) == 1) & (gaps_after[candidates[:-1]] != _NEW_LINE)
        )
        is_adjacent = gaps_after[candidates[left]] <= _TIGHT
        parents, children = _repeated_token_edges(
            keys[candidates], ~is_common_word & (self.ends - self.starts > 2)
        )
        same_shape = shapes[candidates[parents]] == shapes[candidates[children]]
        self.edges = [
            (left[is_adjacent], left[is_adjacent] + 1),
            (left[~is_adjacent], left[~is_adjacent] + 1),
            (parents[same_shape], children[same_shape]),
            (parents[~same_shape], children[~same_shape]),
        ]
        self.lone_edges = self.edges[:2] + [(parents[:0], children[:0])] * 2

        # Initials and short digit groups are ambiguous out of context, so their labels don't propagate.
        min_lengths = np.where(n_digits[candidates] > 0, _SIMILAR_DIGITS, 2)
        self.distinctive = self.ends - self.starts >= min_lengths
        self._alike_to = group_ids

    def carry(self, labels: np.ndarray) -> np.ndarray:
        """Propagate the first label of each ``distinctive`` token to its unlabelled occurrences."""
        sources = np.flatnonzero((labels > 0) & self.distinctive)
        group_ids, first_indices = np.unique(self._alike_to[sources], return_index=True)
        label_by_group = np.zeros_like(labels)
        label_by_group[group_ids] = labels[sources[first_indices]]
        return np.where(labels > 0, labels, label_by_group[self._alike_to])

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Label each token with the 1-based ``PII_KINDS`` index of an overlapping span, or 0."""
        labels = np.zeros(len(self.starts), np.intp)
        for offset, text_spans in zip(self.characters.starts, spans, strict=True):
            for span in text_spans:
                start_idx = np.searchsorted(
                    self.ends, offset + span.start, side="right"
                )
                end_idx = np.searchsorted(self.starts, offset + span.end)
                labels[start_idx:end_idx] = PII_KINDS.index(span.kind) + 1
        return labels


def _ascii_table(values: dict[str, int], default: int) -> np.ndarray:
    table = np.full(128, default, np.min_scalar_type(default))
    for chars, value in values.items():
        table[list(chars.encode())] = value
    return table


def _token_shapes(
    lengths: np.ndarray,
    n_upper: np.ndarray,
    n_digits: np.ndarray,
    n_joiners: np.ndarray,
) -> np.ndarray:
    """Classify words by case, numbers by digit count, and alphanumeric codes by length and case."""
    shapes = np.where(n_upper > 1, MIXED_CASE, n_upper)
    shapes[n_upper == lengths] = CAPITALS
    shapes[(n_upper == 1) & (lengths == 1)] = INITIAL
    digit_tokens = np.flatnonzero(n_digits)
    lengths = lengths[digit_tokens]
    n_upper = n_upper[digit_tokens]
    n_digits = n_digits[digit_tokens]
    number_shapes = (
        _FIRST_NUMBER
        + 2 * np.digitize(n_digits, _DIGIT_COUNT_BIN_EDGES)
        + (n_joiners[digit_tokens] > 0)
    )
    case_classes = (n_upper > 0).astype(np.intp) + (n_upper + n_digits == lengths)
    code_shapes = (
        _FIRST_CODE_SHAPE
        + 3 * np.digitize(lengths, _CODE_LENGTH_BIN_EDGES)
        + case_classes
    )
    shapes[digit_tokens] = np.where(n_digits == lengths, number_shapes, code_shapes)
    return shapes


def _cue_words() -> list[tuple[int, list[str]]]:
    return [(kind, words.split()) for kind, words in enumerate(CUES.values(), start=1)]


def _lookup_cues(token_hashes: np.ndarray) -> np.ndarray:
    """Map each token hash to the 1-based index of its ``CUES`` category, or 0 if not a cue."""
    kinds = np.array([kind for kind, words in _cue_words() for _ in words])
    cue_batch = CharacterBatch([word for _, words in _cue_words() for word in words])
    cue_hashes = cue_batch.runs(cue_batch.kinds <= DIGIT)[2]
    order = np.argsort(cue_hashes)
    indices = order.take(np.searchsorted(cue_hashes[order], token_hashes), mode="clip")
    return kinds[indices] * (cue_hashes[indices] == token_hashes)


def _form(token: str) -> int:
    """Return the 1-based id of the PII or format pattern matching the entire token, or 0."""
    for span in find_pattern_spans(token):
        if span.end - span.start == len(token):
            return PII_KINDS.index(span.kind) + 1
    return next(
        (
            idx
            for idx, pattern in enumerate(_FORMAT_PATTERNS, len(PII_KINDS) + 1)
            if pattern.fullmatch(token)
        ),
        0,
    )


def _isin_sorted(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    lookup_keys = np.sort(lookup_keys)
    return np.searchsorted(lookup_keys, keys, side="right") > np.searchsorted(
        lookup_keys, keys
    )


def _repeated_token_edges(
    keys: np.ndarray, eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build edges that connect tokens sharing a key into a binary tree.

    A tree needs one edge per repeat rather than one per pair, while message passing still reaches
    every occurrence in a few iterations.
    """
    tokens = np.flatnonzero(eligible)
    tokens = tokens[np.argsort(keys[tokens], kind="stable")]
    group_positions = segment_positions(np.unique(keys[tokens], return_counts=True)[1])
    parents = np.arange(len(tokens)) - group_positions + (group_positions - 1) // 2
    return tokens[parents[group_positions > 0]], tokens[group_positions > 0]
