"""NumPy helpers for a task's batch of texts: tokenization, hashing and ragged arrays."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of text tokenized at a time. A typical batch is one chunk; a very long text spans many.
PART_BYTES = 5 << 20

_SEARCH_BYTES = 1 << 16

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values into hashes of the ordered pairs."""
    left_hash = left.view(np.uint64) * _HASH_MULTIPLIER
    return ((left_hash ^ left_hash >> 32) + right.view(np.uint64)) * _HASH_MULTIPLIER


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is within `budget`."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // budget
    return (
        slice(start, end) for start, end in pairwise(run_bounds(slice_ids).tolist())
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_classes(*patterns: bytes) -> np.ndarray:
    """Map each byte value to the 1-based index of the first matching pattern, or 0 if none match."""
    byte_classes = np.zeros(256, np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        byte_classes[
            [match.start() for match in re.finditer(pattern, bytes(range(256)))]
        ] = class_id
    return byte_classes


@dataclass(frozen=True)
class WordChunk:
    """The dictionary-encoded words in one chunk of a text batch, in order.

    Word `i` is `distinct[index[i]]` and starts at byte offset `start[i]` in the batch. Text `t`
    contains the words in `[bounds[t], bounds[t + 1])`. The first `n_repeated` words overlap with
    the previous chunk, and `ending` holds the indices of the texts that end in this chunk.
    """

    distinct: pa.Array
    index: np.ndarray
    start: np.ndarray
    bounds: np.ndarray
    n_repeated: int
    ending: range

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(
    texts: pa.Array, byte_classes: np.ndarray, overlap: int = 0
) -> Iterator[WordChunk]:
    """Tokenize texts into runs of one byte class (see `build_byte_classes`); class 0 is a delimiter.

    Yield at least one chunk, each covering about `PART_BYTES` of text. Each chunk starts with the
    preceding `overlap` words, so no n-gram is lost at a chunk boundary.
    """
    data, text_offsets = flatten_text_bytes(texts)
    chunk_start = chunk_end = n_repeated = n_completed = 0
    while True:
        chunk_end = _next_word_boundary(data, byte_classes, chunk_end + PART_BYTES)
        words, word_starts = _runs(
            data[chunk_start:chunk_end],
            text_offsets.clip(chunk_start, chunk_end) - chunk_start,
            byte_classes,
        )
        word_starts += chunk_start
        bounds = word_starts.searchsorted(text_offsets)
        completed_rows = range(
            n_completed, text_offsets[1:].searchsorted(chunk_end, "right")
        )
        yield WordChunk(
            words.dictionary,
            words.indices.to_numpy(),
            word_starts,
            bounds,
            n_repeated,
            completed_rows,
        )
        if chunk_end == len(data):
            return
        n_repeated = min(overlap, len(word_starts))
        n_completed = completed_rows.stop
        chunk_start = word_starts[-n_repeated] if n_repeated else chunk_end


def _next_word_boundary(data: np.ndarray, byte_classes: np.ndarray, offset: int) -> int:
    """Return the first position at or after `offset` that does not split a word."""
    for window_start in range(offset, len(data), _SEARCH_BYTES):
        class_ids = byte_classes[data[window_start - 1 : window_start + _SEARCH_BYTES]]
        is_boundary = (class_ids[1:] != class_ids[:-1]) | (class_ids[1:] == 0)
        if is_boundary.any():
            return window_start + int(is_boundary.argmax())
    return len(data)


def _runs(
    data: np.ndarray, text_offsets: np.ndarray, byte_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return dictionary-encoded words and their start offsets. No word crosses a text boundary."""
    class_ids = np.frombuffer(
        data.tobytes().translate(byte_classes.tobytes()), np.uint8
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_word = class_ids[run_offsets[:-1]] > 0
    buffers = [None, pa.py_buffer(run_offsets), pa.py_buffer(data)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(run_offsets) - 1, buffers)
    return runs.filter(is_word).dictionary_encode(), run_offsets[:-1][is_word]
