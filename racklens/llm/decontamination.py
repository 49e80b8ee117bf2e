"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each task slides a window over
its own documents, looks up each window's hash, and verifies every hit by comparing the words. The
corpus is never shuffled, so even a passage shared by a third of it does not become a hot key.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from racklens.llm.arrays import (
    WordChunk,
    build_byte_classes,
    flatten_text_bytes,
    mix,
    concat_ranges,
    split_words,
)
from racklens.llm.tasks import (
    Batches,
    with_arrow_columns,
    broadcast,
    map_batches,
    text_blocks,
    with_safe_column_names,
)
from racklens.scratch import materialize

_WORD_BYTE_CLASSES = build_byte_classes(rb"[0-9a-z\x80-\xff]")

_SPANS_TYPE = "array<struct<first_word: int, n_words: int, start: int, end: int>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_OUTPUT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")

# Broadcast overhead per window, excluding its strings: hash, width, offsets and filter.
_WINDOW_OVERHEAD_BYTES = 56

_COUNTED_BYTES = 1 << 20


class Span(NamedTuple):
    """A run of consecutive matched words in a text, with its character offsets."""

    first_word: int
    n_words: int
    start: int
    end: int


class WindowSet:
    """Windows sorted by hash, with a prefilter that rejects most other hashes in one lookup."""

    def __init__(self, windows: pa.Table):
        self.windows = windows.sort_by("hash").combine_chunks()
        self._hashes = self.windows["hash"].to_numpy()
        self._widths = set(pc.unique(windows["width"]).to_pylist())
        self.max_width = max(self._widths, default=1)
        self._shift = 60 - len(windows).bit_length()
        self._filter = np.zeros(1 << (64 - self._shift), bool)
        self._filter[self._hashes >> self._shift] = True

    def occurrences(self, words: WordChunk) -> np.ndarray:
        """Return three rows holding the start word, width and window index of verified matches."""
        rows = words.rows()
        matches = [np.empty((3, 0), np.int64)]
        for width, hashes in _window_hashes(words, self.max_width):
            if width not in self._widths:
                continue
            starts = np.flatnonzero(self._filter[hashes >> self._shift])
            starts = starts[rows[starts] == rows[starts + width - 1]]
            low = self._hashes.searchsorted(hashes[starts])
            n_candidates = self._hashes.searchsorted(hashes[starts], "right") - low
            starts = np.repeat(starts, n_candidates)
            window_idx = concat_ranges(low, n_candidates)
            is_match = pc.equal(
                _build_window_texts(words, starts, width),
                self.windows["window"].take(window_idx),
            )
            matches.append(
                np.array([starts, np.full_like(starts, width), window_idx])[
                    :, is_match.to_numpy()
                ]
            )
        return np.concatenate(matches, axis=1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    width: int = 13,
    words_per_hit: int = 20,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Annotate each full text with its overlap with `benchmark`, a table of `item_id` and `text`.

    A window is `width` consecutive words of an item, or all the words of a shorter item. A document
    word is a hit if it falls within any occurrence of a window. The added columns are `n_words`,
    `n_hit`, the sorted `item_ids` (as strings) with matching windows, the `spans` of matched words
    (with `start` and `end` as 0-based character offsets), and `contaminated`, which is true if at
    least one in `words_per_hit` words is a hit.

    If the benchmark's windows exceed `max_broadcast_bytes`, they are hash-partitioned into shards
    of that size and the corpus is scanned once per shard, with the same result.

    Null texts have no words, an empty benchmark matches nothing, duplicate items count once, and an
    item with a null id can match but is not listed. All rows are kept; existing columns with the
    same names are replaced.
    """
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    schema = "hash long, width long, window binary, item_id string"
    windows = materialize(
        map_batches(items, partial(_extract_item_windows, width), schema).distinct()
    )
    payload_bytes = length("window") + coalesce(octet_length("item_id"), lit(0))
    (n_bytes,) = windows.agg(F.sum(payload_bytes + _WINDOW_OVERHEAD_BYTES)).first()
    n_shards = ceil((n_bytes or 1) / max_broadcast_bytes)
    empty_hits = {
        "item_ids": array().cast("array<string>"),
        "spans": array().cast(_SPANS_TYPE),
    }
    scanned = docs.drop(*_OUTPUT_COLUMNS).withColumns(empty_hits)
    for shard_id in range(n_shards):
        shard = windows.filter(pmod(xxhash64("hash", "item_id"), n_shards) == shard_id)
        shard = shard.groupBy("hash", "width", "window").agg(
            collect_list("item_id").alias("items")
        )
        scan = partial(
            _scan_for_hits, broadcast(docs.sparkSession, WindowSet(shard.toArrow()))
        )
        # Materialize between scans so that no executor holds two shards at once.
        input_df = materialize(scanned) if shard_id else scanned
        scanned = with_arrow_columns(
            input_df, [text_col, "item_ids", "spans"], _FINDINGS_SCHEMA, scan
        )
    is_contaminated = (col("n_hit") > 0) & (
        col("n_hit") * words_per_hit >= col("n_words")
    )
    return scanned.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving all columns unchanged."""
    renamed, safe_text_col = with_safe_column_names(docs, text_col)
    annotated = find_contamination(renamed, benchmark, safe_text_col, **options)
    return (
        annotated.filter(~col("contaminated"))
        .select(*renamed.columns)
        .toDF(*docs.columns)
    )


def cut_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Remove every span of matched words from the text, keeping all rows. Null text stays null."""

    def clean_batch(texts: pa.Array, spans: pa.Array) -> list[list[str | None]]:
        return [list(map(_remove_spans, texts.to_pylist(), spans.to_pylist()))]

    renamed, safe_text_col = with_safe_column_names(docs, text_col)
    annotated = find_contamination(renamed, benchmark, safe_text_col, **options)
    cleaned = with_arrow_columns(
        annotated, [safe_text_col, "spans"], f"{safe_text_col} string", clean_batch
    )
    return cleaned.select(*renamed.columns).toDF(*docs.columns)


def _remove_spans(text: str | None, spans: list[dict]) -> str | None:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return text and "".join(text[start:end] for start, end in zip(starts, ends))


def _window_hashes(
    words: WordChunk, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to `max_width` with the hash of the window starting at each word."""
    hashes = word_hashes = words.distinct_hashes()[words.index]
    for width in range(1, max_width + 1):
        yield width, hashes.view(np.int64)
        hashes = mix(hashes[:-1], word_hashes[width:])


def _build_window_texts(words: WordChunk, starts: np.ndarray, width: int) -> pa.Array:
    """Return the space-joined text of the window beginning at each word index in `starts`."""
    vocab = words.distinct.cast(pa.binary())
    columns = [vocab.take(words.index[starts + offset]) for offset in range(width)]
    return pc.binary_join_element_wise(*columns, b" ")


def _extract_item_windows(max_width: int, batches: Batches) -> Batches:
    for block in text_blocks(batches):
        texts = pc.ascii_lower(block["text"])
        n_words = sum(
            np.diff(words.bounds) for words in split_words(texts, _WORD_BYTE_CLASSES)
        )
        for words in split_words(texts, _WORD_BYTE_CLASSES, overlap=max_width - 1):
            rows = words.rows()
            window_widths = np.minimum(n_words, max_width)[rows]
            in_bounds = np.arange(len(rows)) + window_widths <= words.bounds[1:][rows]
            for width, hashes in _window_hashes(words, max_width):
                starts = np.flatnonzero(in_bounds & (window_widths == width))
                yield pa.record_batch(
                    {
                        "hash": hashes[starts],
                        "width": np.full_like(starts, width),
                        "window": _build_window_texts(words, starts, width),
                        "item_id": block["item_id"].take(rows[starts]),
                    }
                )


def _scan_for_hits(
    shared: Broadcast, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
) -> tuple:
    """Scan the texts against one shard of windows and merge its hits with earlier shards' hits."""
    window_set = shared.value
    n_words = np.zeros(len(texts), np.int64)
    ids_by_row = [set(row_ids) for row_ids in item_ids.to_pylist()]
    spans_by_row = [
        [Span(**span) for span in row_spans] for row_spans in spans.to_pylist()
    ]
    for words in split_words(
        pc.ascii_lower(texts), _WORD_BYTE_CLASSES, overlap=window_set.max_width - 1
    ):
        rows = words.rows()
        starts, widths, window_idx = window_set.occurrences(words)
        hit_rows, hit_windows = np.unique([rows[starts], window_idx], axis=1)
        hit_item_ids = window_set.windows["items"].take(hit_windows).to_pylist()
        for row, ids in zip(hit_rows.tolist(), hit_item_ids):
            ids_by_row[row].update(ids)

        word_offsets = n_words - np.bincount(
            rows[: words.n_repeated], minlength=len(texts)
        )
        for row, span in _iter_hit_spans(
            texts, words, concat_ranges(starts, widths), word_offsets
        ):
            spans_by_row[row].append(span)
        n_words = word_offsets + np.diff(words.bounds)
    merged = list(map(_merge_spans, spans_by_row))
    n_hit = [sum(span.n_words for span in row_spans) for row_spans in merged]
    return n_words, n_hit, list(map(sorted, ids_by_row)), merged


def _iter_hit_spans(
    texts: pa.Array, words: WordChunk, hits: np.ndarray, word_offsets: np.ndarray
) -> Iterator[tuple[int, Span]]:
    """Iterate over (row index, span) pairs, one for each run of matched words in a chunk.

    `word_offsets` holds the number of words in each text that precede the chunk.
    """
    is_hit = np.zeros(len(words.index), bool)
    continues = np.zeros(len(words.index) + 1, bool)
    is_hit[hits] = True
    continues[1:-1] = is_hit[1:] & is_hit[:-1]
    continues[words.bounds] = False
    first = np.flatnonzero(is_hit & ~continues[:-1])
    last = np.flatnonzero(is_hit & ~continues[1:])
    rows = words.bounds.searchsorted(first, "right") - 1
    data, text_bounds = flatten_text_bytes(texts)
    last_length = pc.binary_length(words.distinct).to_numpy()[words.index[last]]
    byte_offsets = np.array(
        [text_bounds[rows], words.start[first], words.start[last] + last_length]
    )
    text_start, start, end = _to_char_offsets(data, byte_offsets)
    first_word = first - words.bounds[rows] + word_offsets[rows]
    fields = np.array(
        [first_word, last - first + 1, start - text_start, end - text_start]
    )
    return zip(rows.tolist(), map(Span._make, fields.T.tolist()))


def _to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to character offsets."""
    n_continuation_bytes = np.zeros_like(byte_offsets)
    for start in range(0, byte_offsets.max(initial=0), _COUNTED_BYTES):
        continuation_offsets = np.flatnonzero(
            data[start : start + _COUNTED_BYTES] & 0xC0 == 0x80
        )
        n_continuation_bytes += continuation_offsets.searchsorted(byte_offsets - start)
    return byte_offsets - n_continuation_bytes


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Sort the spans and merge any that overlap or are adjacent."""
    merged = []
    for span in sorted(spans):
        if merged and span.first_word <= merged[-1].first_word + merged[-1].n_words:
            last = merged.pop()
            n_words = max(
                last.n_words, span.first_word + span.n_words - last.first_word
            )
            span = last._replace(n_words=n_words, end=max(last.end, span.end))
        merged.append(span)
    return merged
