"""Detect and collapse periodic runs: consecutive repetitions of a word sequence within a text.

A run is at least twice as long as its smallest period and cannot be extended in either direction.
Words are split on ASCII whitespace and compared without normalization.

Runs are found with the suffix automaton in `squares`, after a prefilter drops words that cannot
belong to one. A run minus its first period equals the run minus its last, and together these cover
the run. Every word of a run therefore lies in an n-gram, half the minimum run length, that occurs
at least twice in the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    expr,
    format_string,
    get,
    sha2,
    size,
    transform,
)

from racklens.llm.arrays import mix, run_bounds
from racklens.llm.squares import maximal_runs
from racklens.llm.tasks import with_arrow_columns

_OUTPUT_SCHEMA = (
    "runs array<struct<start long, length long, period long>>, collapsed string"
)


def find_runs(
    docs: DataFrame, text_col: str = "text", min_length: int = 12
) -> DataFrame:
    """Add the `runs` of at least `min_length` words in each full text, and the `collapsed` text.

    Each run has a `start` (zero-based word index), a `length` and a `period` of any size. Runs are
    sorted by start, then period, and may overlap. `collapsed` drops every word that falls after the
    first period of a run and joins the rest with spaces.

    Null or blank texts have no runs and collapse to the empty string. All rows are preserved,
    including duplicates, and existing columns with the output names are overwritten. No shuffle is
    needed. A text of n words takes O(n log n) time and O(n) memory.
    """
    return with_arrow_columns(
        docs, [text_col], _OUTPUT_SCHEMA, partial(_find_and_collapse_runs, min_length)
    )


def summarize_runs(runs_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Summarize each `find_runs` row: run count, longest run and SHA-256 of both output columns.

    Ties for the longest run go to the first; its four columns are null if there are no runs.
    `exponent_milli` is its length divided by its period, in thousandths.
    """
    lengths = col("runs.length")
    longest = get("runs", (array_position(lengths, array_max(lengths)) - 1).cast("int"))
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return runs_df.withColumn("longest", longest).select(
        id_col,
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _find_and_collapse_runs(min_length: int, texts: pa.Array) -> tuple[list, pa.Array]:
    # A blank text is split into one empty word, which is in no run and joins to the empty string.
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy()
    row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    runs = [[] for _ in range(len(texts))]
    keep_mask = np.ones(len(word_ids), bool)
    for low, high in _candidate_ranges(word_ids, row_ids, min_length):
        row_id = row_ids[low]
        for start, length, period in maximal_runs(memoryview(word_ids[low:high])):
            if length >= min_length:
                runs[row_id].append(
                    (low - int(offsets[row_id]) + start, length, period)
                )
                keep_mask[low + start + period : low + start + length] = False
    collapsed_offsets = np.flatnonzero(keep_mask).searchsorted(offsets).astype(np.int32)
    collapsed_words = pa.ListArray.from_arrays(
        collapsed_offsets, words.filter(keep_mask)
    )
    return runs, pc.binary_join(collapsed_words, pa.scalar(" ", words.type))


def _candidate_ranges(
    word_ids: np.ndarray, row_ids: np.ndarray, min_length: int
) -> Iterator[tuple[int, int]]:
    """Return word ranges that fully contain every run. Hash collisions can only widen them."""
    ngram_size = (min_length + 1) // 2
    n_ngrams = max(0, len(word_ids) - ngram_size + 1)
    ngram_hashes = row_ids[:n_ngrams]
    for shift in range(ngram_size):
        ngram_hashes = mix(
            ngram_hashes, word_ids[shift : shift + n_ngrams].astype(np.int64)
        )
    sorted_hashes = np.sort(ngram_hashes)
    repeated_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    is_repeated = np.asarray(pc.is_in(ngram_hashes, repeated_hashes))
    is_covered = np.zeros(len(word_ids), bool)
    for shift in range(ngram_size):
        is_covered[shift : shift + n_ngrams] |= is_repeated
    bounds = run_bounds(np.where(is_covered, row_ids, -1))
    is_candidate = is_covered[bounds[:-1]] & (np.diff(bounds) >= min_length)
    return zip(bounds[:-1][is_candidate].tolist(), bounds[1:][is_candidate].tolist())
