"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python code."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which byte values are in ``members``."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE = ~build_byte_lookup(b" \t\n\v\f\r")


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a boolean mask of length ``size`` marking positions in any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram starting at each position. The last ``length - 1`` n-grams are incomplete."""
    ngram_hashes = np.full(len(hashes), length, np.uint64)
    for shift in range(min(length, len(hashes))):
        ngram_hashes[: len(hashes) - shift] ^= hashes[shift:]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
    return ngram_hashes.view(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch with batch-wide word indices: text i spans ``edges[i]:edges[i + 1]``.

    ``owners`` holds each word's row index and ``byte_starts`` its offset in ``flatten_to_bytes(texts)``.
    """

    values: pa.Array
    edges: np.ndarray
    owners: np.ndarray
    byte_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_lookup: np.ndarray = NON_WHITESPACE
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of bytes with the same non-zero class in ``byte_lookup``."""
        data, byte_offsets = flatten_to_bytes(texts)
        byte_classes = np.frombuffer(
            data.tobytes().translate(byte_lookup.astype(np.uint8)), np.uint8
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[byte_offsets] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        word_offsets = np.searchsorted(starts, byte_offsets)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        return cls(
            to_binary_array(data[in_word], sizes_to_offsets(ends - starts)),
            word_offsets,
            row_indices,
            starts,
        )

    def __len__(self) -> int:
        return len(self.values)

    def counts(self) -> np.ndarray:
        return np.diff(self.edges)

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-wide word indices to zero-based positions within each text."""
        return word_indices - self.edges[self.owners[word_indices]]

    def starts_of_runs(self, length: int) -> np.ndarray:
        """Return the start index of each window of ``length`` words that fits within one text."""
        start_rows = self.owners[: max(len(self) - length + 1, 0)]
        return np.flatnonzero(start_rows == self.owners[length - 1 :])

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their vocabulary indices and the vocabulary."""
        encoded = pc.dictionary_encode(self.values)
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        codes, vocabulary = self.vocabulary()
        return hash_values(vocabulary)[codes]

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words of each half-open span with single spaces."""
        sizes = ends - starts
        offsets = sizes_to_offsets(sizes)
        word_indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        grouped = pa.LargeListArray.from_arrays(offsets, self.values.take(word_indices))
        return pc.binary_join(grouped, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words set in ``mask`` as half-open (start, end) spans."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.edges] = False
        first_indices = np.flatnonzero(mask & ~continues_run[:-1])
        last_indices = np.flatnonzero(mask & ~continues_run[1:])
        bounds = [self.positions(first_indices), self.positions(last_indices) + 1]
        runs = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(
            np.searchsorted(first_indices, self.edges), runs
        )


def hash_values(values: pa.Array) -> np.ndarray:
    np_values = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np_values), np.uint64, len(np_values)
    )
