"""N-gram counting and lookup, the two steps that shuffle every token in a corpus.

As Spark rows, n-grams would be several times the corpus size, so they are shuffled as `packets`.
Duplicate n-grams are pre-aggregated per block of texts, so no n-gram or context becomes a hot key.

Each word is encoded as a 64-bit integer: its frequency rank for common words, which compresses well,
or its hash otherwise. Column `w0` holds an n-gram's last word, `w1` the one before it, and so on.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from racklens.llm.arrays import WordChunk, build_byte_classes, run_bounds, split_words
from racklens.llm.packets import (
    ENTRIES,
    PACKET_SCHEMA,
    QUERIES,
    SHARD_ROWS,
    SUMS,
    Exchange,
    hash_columns,
    iter_shards,
)
from racklens.llm.tasks import Batches, broadcast, map_batches, text_blocks

# Codes for the start-of-text padding and the end-of-text token.
START, END = 0, 1
_END_HASH = 0

# Deliberately high estimate of the words each input partition adds to the vocabulary.
_NEW_WORDS_PER_PARTITION = 500_000

_WORD_BYTES = build_byte_classes(rb"[^\x20\x09-\x0d]")


class LogProbTable(NamedTuple):
    """A `log_prob` table keyed by the `words` columns, with a bounded `head` of frequent entries."""

    words: list[str]
    table: DataFrame
    head: DataFrame


def word_columns(order: int) -> list[str]:
    """Return the column names of an n-gram, last word first."""
    return [f"w{distance}" for distance in range(order)]


class Codebook:
    """Encodes texts as n-grams of word codes, given the hashes of frequent words in rank order."""

    def __init__(self, frequent_hashes: np.ndarray):
        self._frequent = pd.Index(frequent_hashes.view(np.int64))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode frequent words as ranks starting at 2, and all other words as negative numbers."""
        ranks = self._frequent.get_indexer(hashes.view(np.int64))
        return np.where(ranks >= 0, ranks + END + 1, hashes.view(np.int64) | -(2**63))

    def ngrams(
        self, texts: pa.Array, order: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per chunk, each token's text index and a matrix with one n-gram column per token."""
        text_indices = np.arange(len(texts))
        for chunk in _words(texts, overlap=order - 1):
            codes = self.codes(chunk.distinct_hashes())[chunk.index]
            tokens = np.insert(codes, chunk.bounds[1:], END)
            matrix = np.empty((order, len(tokens)), np.int64)
            for distance in range(order):
                matrix[distance] = tokens
                tokens = np.roll(tokens, 1)
                tokens[chunk.bounds[:-1] + text_indices] = START
            output_slice = slice(
                chunk.n_repeated + chunk.ending.start, len(codes) + chunk.ending.stop
            )
            yield np.repeat(text_indices, np.diff(chunk.bounds) + 1)[
                output_slice
            ], matrix[:, output_slice]


def count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` per word `hash` in `text`; a null hash represents the end-of-text token."""

    def count_blocks(batches: Batches) -> Iterator[np.ndarray]:
        for block in text_blocks(batches):
            for chunk in _words(block["text"]):
                yield np.array(
                    [chunk.distinct_hashes().view(np.int64), np.bincount(chunk.index)]
                )
            yield np.array([[_END_HASH], [len(block)]])

    estimated_vocab_size = texts.rdd.getNumPartitions() * _NEW_WORDS_PER_PARTITION
    word_counts = _aggregate_counts(
        texts, count_blocks, ["hash", "count"], estimated_vocab_size
    )
    return word_counts.withColumn("hash", nullif("hash", lit(_END_HASH)))


def code_words(word_counts: DataFrame, codebook: Broadcast) -> DataFrame:
    """Encode the output of `count_words` as unigram counts."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            codes = codebook.value.codes(batch["hash"].fill_null(0).to_numpy())
            codes[np.asarray(batch["hash"].is_null())] = END
            yield pa.record_batch({"w0": codes, "count": batch["count"]})

    return map_batches(word_counts, encode_batches, "w0 long, count long")


def count_ngrams(
    texts: DataFrame, codebook: Broadcast, order: int, n_tokens: int
) -> DataFrame:
    """Return the `count` of each n-gram in the `text` column, which has `n_tokens` tokens in total."""

    def count_blocks(batches: Batches) -> Iterator[np.ndarray]:
        for block in text_blocks(batches):
            yield from (
                _count_unique_columns(ngrams)
                for _, ngrams in codebook.value.ngrams(block["text"], order)
            )

    return _aggregate_counts(
        texts, count_blocks, [*word_columns(order), "count"], n_tokens
    )


def sum_log_probs(
    docs: DataFrame, codebook: Broadcast, order: int, lookups: Sequence[LogProbTable]
) -> DataFrame:
    """Look up every token's n-gram from `docs` (`doc`, `text`) in several tables in a single pass.

    Each output row has a `table` index, a `doc` and a token count `times`. Rows with a `log_prob`
    are partial sums over matched tokens; the other rows hold the words missing from that table.
    Table heads are broadcast and looked up map-side.
    """
    spark = docs.sparkSession
    word_cols = word_columns(order)
    key_positions = [list(map(word_cols.index, lookup.words)) for lookup in lookups]
    exchange = Exchange.holding(spark, max(lookup.table.count() for lookup in lookups))
    heads = [
        _NgramIndex(_to_matrix(head.select(*key_cols, "log_prob").toArrow()))
        for key_cols, _, head in lookups
    ]
    emit_queries = partial(
        _emit_queries, codebook, broadcast(spark, heads), order, key_positions, exchange
    )
    packets = map_batches(docs, emit_queries, PACKET_SCHEMA)
    for table_index, (lookup_cols, table, _) in enumerate(lookups):
        entries = table.select(*lookup_cols, "log_prob")
        packets = packets.union(
            map_batches(
                entries, partial(_pack_entries, exchange, table_index), PACKET_SCHEMA
            )
        )
    columns_ddl = ", ".join(
        f"{name} long" for name in ("table", "doc", *word_cols, "times")
    )
    resolve_queries = partial(_resolve_queries, order, key_positions)
    return map_batches(
        exchange.deliver(packets), resolve_queries, f"{columns_ddl}, log_prob double"
    )


def _aggregate_counts(
    texts: DataFrame,
    count_blocks: Callable[[Batches], Iterator[np.ndarray]],
    output_cols: list[str],
    n_keys: int,
) -> DataFrame:
    """Sum partial counts (last matrix row) by key (other rows), sizing the shuffle for `n_keys`."""
    exchange = Exchange.holding(texts.sparkSession, n_keys)

    def pack_counts(batches: Batches) -> Batches:
        return (exchange.pack(ENTRIES, counts) for counts in count_blocks(batches))

    def merge_counts(batches: Batches) -> Batches:
        for _, packet_groups in iter_shards(batches):
            totals = np.empty((len(output_cols), 0), np.int64)
            for group in packet_groups:
                totals = np.hstack([totals, group.matrix])
                if totals.shape[1] > SHARD_ROWS:
                    totals = _count_unique_columns(totals[:-1], totals[-1])
            totals = _count_unique_columns(totals[:-1], totals[-1])
            # Sort by context to improve compression and make aggregating by context cheaper.
            yield pa.record_batch(
                list(totals.take(np.lexsort(totals[:-1]), axis=1)), names=output_cols
            )

    shuffled = exchange.deliver(map_batches(texts, pack_counts, PACKET_SCHEMA))
    return map_batches(
        shuffled, merge_counts, ", ".join(f"{name} long" for name in output_cols)
    )


class _NgramIndex:
    """N-gram lookup index, built from a matrix whose last row is log probabilities viewed as int64."""

    def __init__(self, matrix: np.ndarray):
        self._log_probs = np.append(matrix[-1].view(float), 0.0)
        self._keys = pd.Index(hash_columns(matrix[:-1]))
        self._place_of_rank = None
        if len(matrix) == 2 and matrix[0].min(initial=0) >= 0:
            # All keys are ranked unigrams, so skip hashing. The last slot is a sentinel for misses.
            self._place_of_rank = np.full(matrix[0].max(initial=0) + 2, -1, np.int32)
            self._place_of_rank[matrix[0]] = np.arange(matrix.shape[1])

    def _places(self, words: np.ndarray) -> np.ndarray:
        if self._place_of_rank is None:
            return self._keys.get_indexer(hash_columns(words))
        return self._place_of_rank[words[0].clip(-1, len(self._place_of_rank) - 1)]

    def settle(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up queries (doc, words, count).

        Return the sums over matches (doc, count, log probability bits) and the unmatched queries.
        """
        indices = self._places(queries[1:-1])
        counts = queries[-1] * (indices >= 0)
        starts = run_bounds(queries[0])[:-1]
        n_matched = np.add.reduceat(counts, starts)
        log_probs = np.add.reduceat(counts * self._log_probs[indices], starts)
        sums = np.array([queries[0][starts], n_matched, log_probs.view(np.int64)])
        return sums.compress(n_matched > 0, axis=1), queries.compress(
            indices < 0, axis=1
        )


def _pack_entries(exchange: Exchange, table: int, batches: Batches) -> Batches:
    return (
        exchange.pack(ENTRIES, _to_matrix(entries), table)
        for entries in _coalesce_batches(batches)
    )


def _emit_queries(
    codebook: Broadcast,
    heads: Broadcast,
    order: int,
    places: list[list[int]],
    exchange: Exchange,
    batches: Batches,
) -> Batches:
    for block in text_blocks(batches):
        for text_indices, ngrams in codebook.value.ngrams(block["text"], order):
            doc_ids = block["doc"].to_numpy()[text_indices]
            counts = np.ones(len(text_indices), np.int64)
            for table, (key_positions, head) in enumerate(zip(places, heads.value)):
                sums, unmatched = head.settle(
                    np.array([doc_ids, *(ngrams[pos] for pos in key_positions), counts])
                )
                yield exchange.pack(
                    QUERIES, _count_unique_columns(unmatched[:-1]), table
                )
                yield exchange.pack(SUMS, sums, table)


def _resolve_queries(order: int, places: list[list[int]], batches: Batches) -> Batches:
    """Load one table shard into memory at a time and stream its queries against it."""
    output_cols = ["table", "doc", *word_columns(order), "times", "log_prob"]

    def build_batch(table: int, doc_ids, words, counts, log_probs) -> pa.RecordBatch:
        words_by_position = dict(zip(places[table], words))
        nulls = pa.nulls(len(doc_ids), pa.int64())
        ngram = [words_by_position.get(pos, nulls) for pos in range(order)]
        return pa.record_batch(
            [np.full(len(doc_ids), table), doc_ids, *ngram, counts, log_probs],
            output_cols,
        )

    for table, packet_groups in iter_shards(batches):
        entry_matrices = [np.empty((len(places[table]) + 1, 0), np.int64)]
        ngram_index = None
        for _, _, kind, matrix in packet_groups:
            if kind == ENTRIES:
                entry_matrices.append(matrix)
                continue
            if kind == QUERIES:
                ngram_index = ngram_index or _NgramIndex(np.hstack(entry_matrices))
                entry_matrices = []
                matrix, (doc_ids, *words, counts) = ngram_index.settle(matrix)
                yield build_batch(
                    table, doc_ids, words, counts, pa.nulls(len(doc_ids), pa.float64())
                )
            doc_ids, counts, log_prob_bits = matrix
            yield build_batch(table, doc_ids, [], counts, log_prob_bits.view(float))


def _words(texts: pa.Array, overlap: int = 0) -> Iterator[WordChunk]:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES, overlap)


def _count_unique_columns(
    matrix: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the distinct columns in order of first appearance, with their counts as an extra row."""
    group_ids, unique_hashes = pd.factorize(hash_columns(matrix))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return np.vstack(
        [
            matrix.take(unique_indices, axis=1),
            np.bincount(group_ids, weights).astype(np.int64),
        ]
    )


def _to_matrix(arrow_table: pa.Table) -> np.ndarray:
    return np.array(
        [column.to_numpy().view(np.int64) for column in arrow_table.columns]
    )


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    """Coalesce small batches so the resulting packets are large enough to compress well."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= SHARD_ROWS // 2:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
