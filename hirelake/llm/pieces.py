"""SentencePiece encoding and decoding, using a Viterbi search with prefix sharing.

The distinct space-marked words in a batch are sorted, which gives a depth-first traversal of their
trie. The search keeps one forward state per character on the path from the root, so each word only
computes the states beyond its common prefix with the previous word.

For a unigram model, the state is the best score of the prefix. BPE scores are merge ranks and
cannot be summed, so a BPE transition is allowed only if merging would leave the two adjacent
pieces unchanged. Exactly one path to each prefix satisfies this constraint, and it is the BPE
segmentation (Berglund and van der Merwe, 2023). In both cases the ids match SentencePiece's own.

Null is treated as empty text and has no pieces; texts are never truncated. Score ties go to the
longer final piece. Rows are processed independently, so duplicate rows get identical results and
empty input gives empty output.
"""

import math
import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from hirelake.functions import ColumnOrName
from hirelake.llm.batches import to_column, apply_text_udf

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Building each trie from more text increases the reuse of words and prefixes.
TRIE_BYTES = 12 << 20

_PAIR_CACHE_SIZE = 500_000
_UNKNOWN_PENALTY = 10
_BATCH_SIZE = 512

# Forward state: (id of the prefix's last piece, start offset of that piece, path score).
_State = tuple[int, int, float]
_NO_PIECE = -1


class PieceModel:
    """A unigram or BPE tokenizer, loaded by default from ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    The model file is read on the driver, and its vocabulary is serialised with the tasks.
    """

    def __init__(self, path: str | None = None):
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            self._serialized = file.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(self._serialized)
        trainer = model.trainer_spec
        piece_types = model.SentencePiece
        self._pieces = [entry.piece for entry in model.pieces]
        self._scores = [entry.score for entry in model.pieces]

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                entry.piece: i
                for i, entry in enumerate(model.pieces)
                if entry.type == piece_type
            }

        self._ids = get_piece_ids(piece_types.NORMAL)
        self._byte_ids = [
            piece_id for _, piece_id in sorted(get_piece_ids(piece_types.BYTE).items())
        ]
        (self._unknown,) = get_piece_ids(piece_types.UNKNOWN).values()
        self._merges = trainer.model_type == trainer.BPE
        self._leading_mark = model.normalizer_spec.add_dummy_prefix
        if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if get_piece_ids(piece_types.USER_DEFINED) or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids
        ):
            raise ValueError(
                "user-defined pieces and pieces that span words are not supported"
            )

        self._surfaces = [b""] * len(self._pieces)
        self._surfaces[self._unknown] = trainer.unk_surface.encode()
        for piece, piece_id in self._ids.items():
            self._surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            self._surfaces[piece_id] = bytes([byte])

    def encode(self, text: ColumnOrName) -> Column:
        """Return a struct of the text's piece ``ids`` and whether the round trip is ``lossless``.

        The round trip is lossy if the model normalises the text or cannot represent it, or if the
        text contains the space marker U+2581, which decodes to a space.
        """

        def encode_and_verify(texts: list[str]) -> dict:
            ids = self._encode(texts)
            lossless = [
                text == decoded
                for text, decoded in zip(texts, self._decode(ids), strict=True)
            ]
            return {"ids": ids, "lossless": lossless}

        schema = "struct<ids array<int>, lossless boolean>"
        return apply_text_udf(encode_and_verify, schema, text, chunk_bytes=TRIE_BYTES)

    def count(self, text: ColumnOrName) -> Column:
        """Return the number of pieces in a text.

        Only the piece count of each distinct word is needed, and the native SentencePiece encoder
        computes that much faster than the Viterbi search.
        """
        model = sentencepiece_model_pb2.ModelProto.FromString(self._serialized)
        model.normalizer_spec.ClearField("precompiled_charsmap")
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        count_pieces = partial(self._count, for_marked_words=model.SerializeToString())
        return apply_text_udf(count_pieces, "int", text, chunk_bytes=TRIE_BYTES)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode piece ids to text, skipping nulls, control ids and out-of-range ids."""

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return pa.array(self._decode(id_lists), pa.string())

        return decode_pieces(coalesce(to_column(ids).cast("array<bigint>"), F.array()))

    def _words(self, texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        normalizer = SentencePieceProcessor(model_proto=self._serialized)
        return _split_on_space_markers(
            normalizer.normalize(text).encode() for text in texts
        )

    def _count(self, texts: Sequence[str], for_marked_words: bytes) -> np.ndarray:
        encoder = SentencePieceProcessor(model_proto=for_marked_words)
        (words, text_offsets), piece_counts = self._words(texts), array("i")
        for start in range(0, len(words.dictionary), _BATCH_SIZE):
            batch = words.dictionary.slice(start, _BATCH_SIZE).to_pylist()
            piece_counts.extend(map(len, encoder.encode(batch, num_threads=1)))
        prefix_sums = np.append(
            0, np.cumsum(np.asarray(piece_counts)[words.indices.to_numpy()])
        )
        return np.diff(prefix_sums[text_offsets])

    def _encode(self, texts: Sequence[str]) -> pa.ListArray:
        words, text_offsets = self._words(texts)
        sort_order = pc.sort_indices(words.dictionary).to_numpy()
        segmented = self._search(words.dictionary.take(sort_order).to_pylist())
        ids_by_word = segmented.take(np.argsort(sort_order)).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _decode(self, id_lists: pa.ListArray) -> Iterable[str]:
        surfaces = pa.array([*self._surfaces, b""])
        empty_id = len(self._surfaces)
        for start in range(0, len(id_lists), _BATCH_SIZE):
            batch = id_lists.slice(start, _BATCH_SIZE)
            ids = batch.flatten().fill_null(empty_id).to_numpy()
            offsets = batch.offsets.to_numpy()
            piece_bytes = surfaces.take(
                np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays(offsets - offsets[0], piece_bytes), b""
            )
            for text in joined.to_pylist():
                yield text.decode(errors="replace").removeprefix(
                    " " * self._leading_mark
                )

    def _search(self, sorted_words: Iterable[str]) -> pa.ListArray:
        """Return the piece ids of each word."""
        step = self._merge_step() if self._merges else self._unigram_step()
        ids, offsets = array("i"), array("i", [0])
        path: list[_State] = [(_NO_PIECE, 0, 0.0)]
        prev_word = ""
        for word in sorted_words:
            prefix_len = 0
            max_prefix_len = min(len(word), len(prev_word))
            while (
                prefix_len < max_prefix_len
                and word[prefix_len] == prev_word[prefix_len]
            ):
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(step(path, word, end))

            reversed_ids, end = [], len(word)
            while end:
                piece_id, end, _ = path[end]
                if piece_id != _NO_PIECE:
                    reversed_ids.append(piece_id)
                elif self._byte_ids:
                    reversed_ids += [
                        self._byte_ids[byte] for byte in reversed(word[end].encode())
                    ]
                elif reversed_ids[-1:] != [self._unknown]:
                    reversed_ids.append(self._unknown)
            ids.fromlist(reversed_ids[::-1])
            offsets.append(len(ids))
            prev_word = word
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _endings(self) -> dict[str, int]:
        """Map each piece to its id, and every other piece suffix to ``_NO_PIECE``."""
        suffixes = (
            piece[start:] for piece in self._ids for start in range(1, len(piece))
        )
        return dict.fromkeys(suffixes, _NO_PIECE) | self._ids

    def _unigram_step(self) -> Callable[[list[_State], str, int], _State]:
        lookup_suffix = self._endings().get
        scores = self._scores
        unknown_score = (
            min(scores[piece_id] for piece_id in self._ids.values()) - _UNKNOWN_PENALTY
        )

        def step(path: list[_State], word: str, end: int) -> _State:
            start = end - 1
            best = _NO_PIECE, start, path[start][2] + unknown_score
            while (
                start >= 0 and (piece_id := lookup_suffix(word[start:end])) is not None
            ):
                if (
                    piece_id != _NO_PIECE
                    and (score := path[start][2] + scores[piece_id]) >= best[2]
                ):
                    best = piece_id, start, score
                start -= 1
            return best

        return step

    def _merge_step(self) -> Callable[[list[_State], str, int], _State]:
        lookup_suffix = self._endings().get
        vocab_size = len(self._pieces)
        pair_cache: dict[int, bool] = {}

        def step(path: list[_State], word: str, end: int) -> _State:
            start = end - 1
            while (
                start >= 0 and (piece_id := lookup_suffix(word[start:end])) is not None
            ):
                if piece_id != _NO_PIECE:
                    prev_id = path[start][0]
                    if (
                        allowed := pair_cache.get(
                            key := prev_id * vocab_size + piece_id
                        )
                    ) is None:
                        if len(pair_cache) == _PAIR_CACHE_SIZE:
                            pair_cache.clear()
                        allowed = pair_cache[key] = self._survives_merging(
                            prev_id, piece_id
                        )
                    if allowed:
                        return piece_id, start, 0.0
                start -= 1
            return _NO_PIECE, end - 1, 0.0

        return step

    def _survives_merging(self, *piece_ids: int) -> bool:
        """Check whether running BPE on the characters of adjacent pieces reproduces the pieces."""
        pieces = [
            self._pieces[piece_id] for piece_id in piece_ids if piece_id != _NO_PIECE
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            merged_ids = [
                self._ids.get(left + right) for left, right in pairwise(symbols)
            ]
            scores = [
                -math.inf if piece_id is None else self._scores[piece_id]
                for piece_id in merged_ids
            ]
            best_index = scores.index(max(scores))
            if merged_ids[best_index] is None:
                break
            symbols[best_index : best_index + 2] = [
                self._pieces[merged_ids[best_index]]
            ]
        return symbols == pieces


def _split_on_space_markers(
    texts: Iterable[bytes],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split normalised texts before each run of space markers.

    Returns the dictionary-encoded words and each text's offset into them.
    """
    joined, text_bounds = bytearray(), [0]
    for text in texts:
        joined += text
        text_bounds.append(len(joined))
    data = np.frombuffer(joined, np.uint8)
    marker = SPACE_MARKER.encode()
    positions = np.flatnonzero(data == marker[0]).astype(np.int32)
    positions = positions[
        (data[positions + 1] == marker[1]) & (data[positions + 2] == marker[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = True
    is_boundary[positions + len(marker)] = False
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(offsets, text_bounds)
