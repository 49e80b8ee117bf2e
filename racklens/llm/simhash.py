"""Near-duplicate document detection with SimHash.

Texts are scanned once to compute fingerprints; after that only ids and fingerprints are shuffled.
Fingerprints are deduplicated first, so a text with millions of copies is one node in the search.
"""

import re
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, struct

from racklens.llm.hamming import N_BITS, link_fingerprints
from racklens.llm.linking import assign_component_ids
from racklens.llm.tasks import with_arrow_columns
from racklens.operators.bounded import broadcast_if_small
from racklens.operators.joins import salted_join
from racklens.operators.rows import keep_first
from racklens.scratch import materialize

SEED = 42

# Matches a chunk of text whose shingles are held in memory at once. Chunks end on a word boundary.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: the bits set in the XXH64 of more than half the shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count each time.
    A text shorter than `shingle_words` is one shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(N_BITS, np.int64)
    n_shingles = 0
    words = []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        n_new_shingles = max(0, len(words) - shingle_words + 1)
        bit_counts += _bit_counts(words, shingle_words)
        n_shingles += n_new_shingles
        del words[:n_new_shingles]
    if not n_shingles:
        bit_counts = _bit_counts(words, len(words))
    return np.packbits(bit_counts > n_shingles // 2).view(np.int64).item()


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add or overwrite the `fingerprint` of each full text. Null texts are treated as empty."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        text_bytes = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        return [
            list(map(partial(fingerprint, shingle_words=shingle_words), text_bytes))
        ]

    return with_arrow_columns(
        docs, [text_col], "fingerprint long", compute_fingerprints
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, `fingerprint` and connected component (`component_id`, `component`).

    All fingerprints within Hamming distance `max_distance` are linked, with no false negatives.
    `component_id` is the smallest id in the component, and `component` is one of its fingerprints.
    Null and empty texts have fingerprint 0 and are linked like any other. Each input row produces
    one output row, including duplicates; a null id never counts as the smallest. Other columns are
    ignored.
    """
    texts = docs.select(id_col, col(text_col).cast("string")).toDF("id", "text")
    fingerprinted = add_fingerprints(texts, shingle_words=shingle_words)
    doc_nodes = materialize(
        fingerprinted.select("id", col("fingerprint").alias("node"))
    )
    nodes = materialize(doc_nodes.groupBy("node").agg(F.min("id").alias("id")))
    components = assign_component_ids(
        nodes, link_fingerprints(nodes.select("node"), max_distance)
    )
    return salted_join(doc_nodes, components.drop("id"), ["node"]).select(
        col("id").alias(id_col),
        col("node").alias("fingerprint"),
        "component_id",
        "component",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id.

    The rest are removed by an anti join on id; if their ids are few enough to broadcast, no text is
    shuffled. Rows with null or non-unique ids are disambiguated by fingerprint, and ties within a
    group are broken by the smallest text.
    """
    components = find_near_duplicates(
        docs, id_col, text_col, shingle_words, max_distance
    )
    components = materialize(
        components.toDF("id", "fingerprint", "component_id", "component")
    )
    is_canonical = col("id").eqNullSafe(col("component_id"))
    id_stats = components.groupBy("id").agg(
        count("*").alias("n_rows"), every(is_canonical).alias("leads")
    )
    id_stats = id_stats.withColumn("is_unclear", expr("n_rows > 1 OR id IS NULL"))
    excluded_ids = materialize(id_stats.filter("is_unclear OR NOT leads"))

    keyed_docs = docs.select(col(id_col).alias("id"), struct("*").alias("doc"))
    unambiguous = keyed_docs.filter("id IS NOT NULL").join(
        broadcast_if_small(excluded_ids), "id", "anti"
    )
    ambiguous_ids = excluded_ids.filter("is_unclear").select(
        col("id").alias("unclear_id")
    )
    if ambiguous_ids.isEmpty():
        return unambiguous.select("doc.*")

    is_ambiguous = col("id").eqNullSafe(col("unclear_id"))
    ambiguous_ids = broadcast_if_small(ambiguous_ids)
    ambiguous = keyed_docs.join(ambiguous_ids, is_ambiguous, "semi").withColumn(
        "text", col("doc")[text_col]
    )
    join_key = struct("id", "fingerprint").alias("key")
    fingerprinted = add_fingerprints(ambiguous, shingle_words=shingle_words).select(
        join_key, "text", "doc"
    )
    canonical_keys = (
        components.filter(is_canonical)
        .join(ambiguous_ids, is_ambiguous, "semi")
        .select(join_key, "component")
    )
    candidates = keep_first(fingerprinted, ["key"], ["text"]).join(
        canonical_keys.distinct(), "key"
    )
    resolved = keep_first(candidates, ["component"], ["text"])
    return unambiguous.select("doc.*").union(resolved.select("doc.*"))


def _bit_counts(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Count how many shingle hashes have each bit set."""
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, N_BITS)
        .sum(axis=0, dtype=np.int32)
    )
