"""Byte-level BPE encoding and decoding, with long texts encoded in parallel by a tree merge.

A long text is bisected, ignoring word boundaries, into small leaves that are encoded in separate
tasks. Siblings are then merged level by level: a window of tokens around each boundary is
re-encoded, and doubled in size until the new tokens exactly match the old ones on both sides. The
result is identical to encoding the text in a single pass. A short text is a single-leaf tree.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from racklens.llm.tasks import with_arrow_columns, broadcast
from racklens.llm.vocabularies import read_byte_level_bpe
from racklens.scratch import materialize

# Byte-level BPE pre-tokenization regex: contractions, letters, digits, symbols and whitespace.
# Whitespace is matched in bounded steps, as a million spaces would overflow the regex stack.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s"

# Each split depends on the four characters on either side of it.
_SPLIT_CONTEXT_BYTES = 16

_TOKEN_IDS_SCHEMA = "token_ids array<int>"


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE tokenizer defined by its ordinary token ids (in merge order) and special token ids."""

    ordinary: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairEncoding":
        """Load the encoding from a tokenizer JSON file."""
        return cls(*read_byte_level_bpe(path))

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. Special token strings map to their special ids."""
        return self._merger.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.append(0, np.cumsum(token_ids.value_lengths().fill_null(0)))
        return _to_python_strings(
            pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        )

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the token ids of their concatenation.

        A token sequence is the correct encoding of its text if the same holds for every adjacent
        pair. Old and new tokens can therefore be spliced at any shared token, provided it is far
        enough from the text boundary and the window edge that neither can shift a split or a
        special token. Half a window exceeds that distance, and the outer halves must match.
        """
        max_special_bytes = max(
            (len(token.encode()) for token in self.special), default=0
        )
        half_window = 2 * (max_special_bytes + _SPLIT_CONTEXT_BYTES)
        ids = np.concatenate([left, right])
        while True:
            start = self._character_boundary(ids, len(left) - 2 * half_window, -1)
            end = self._character_boundary(ids, len(left) + 2 * half_window, +1)
            old = ids[start:end]
            new = self.encode(self._merger.decode(old.tolist()))
            left_matches = start == 0 or np.array_equal(
                new[:half_window], old[:half_window]
            )
            right_matches = end == len(ids) or np.array_equal(
                new[-half_window:], old[-half_window:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new, ids[end:]])
            half_window *= 2

    def _character_boundary(self, ids: np.ndarray, index: int, step: int) -> int:
        """Move `index` by `step` until its token starts on a UTF-8 character boundary."""
        decode_token = self._merger.decode_single_token_bytes
        while 0 < index < len(ids) and decode_token(ids[index])[0] & 0xC0 == 0x80:
            index += step
        return min(max(index, 0), len(ids))

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        vocab_kwargs = {
            "mergeable_ranks": self.ordinary,
            "special_tokens": self.special,
        }
        return tiktoken.Encoding("byte-level", pat_str=_SPLIT_PATTERN, **vocab_kwargs)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        id_to_token = {
            token_id: token
            for token, token_id in (self.ordinary | self.special).items()
        }
        return pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)], pa.binary()
        )


def encode(
    docs: DataFrame,
    encoding: BytePairEncoding,
    text_col: str = "text",
    leaf_bytes: int = 32_768,
) -> DataFrame:
    """Add a `token_ids` column with the token ids of each full text.

    Texts of up to `leaf_bytes` are encoded map-side; only longer ones are shuffled. Null text is
    treated as empty. All rows are kept, including duplicates. An existing `token_ids` column is
    replaced.
    """
    shared = broadcast(docs.sparkSession, encoding)
    encode_batch = partial(_encode_texts, shared)
    docs = docs.drop("token_ids")
    is_long = coalesce(octet_length(text_col), lit(0)) > leaf_bytes
    short_docs = with_arrow_columns(
        docs.filter(~is_long), [text_col], _TOKEN_IDS_SCHEMA, encode_batch
    )

    # Materialize so that the generated tree ids stay stable across task retries.
    tree_id = monotonically_increasing_id().alias("tree")
    long_docs = materialize(
        docs.filter(is_long).select(tree_id, struct("*").alias("doc"))
    )
    texts = long_docs.select("tree", col("doc")[text_col].alias("text"))
    split_texts = with_arrow_columns(
        texts, ["text"], "text array<string>", partial(_split_into_leaves, leaf_bytes)
    )
    leaves = split_texts.select(
        "tree",
        size("text").alias("n_leaves"),
        posexplode("text").alias("place", "text"),
    ).repartition("tree", "place")
    leaves = materialize(
        with_arrow_columns(leaves, ["text"], _TOKEN_IDS_SCHEMA, encode_batch).drop(
            "text"
        )
    )

    def get_leaves_at(depth: int) -> DataFrame:
        return leaves.filter(col("n_leaves") == 1 << depth).drop("n_leaves")

    (max_leaves,) = leaves.agg(F.max("n_leaves")).first()
    nodes = get_leaves_at(0)
    for depth in range((max_leaves or 1).bit_length() - 1, 0, -1):
        nodes = _merge_siblings(nodes.unionByName(get_leaves_at(depth)), shared)
    return short_docs.union(long_docs.join(nodes, "tree").select("doc.*", "token_ids"))


def decode(
    docs: DataFrame, encoding: BytePairEncoding, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the text of each token id list, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. All rows are kept and an existing `decoded` column is replaced. No shuffle is needed.
    """
    shared = broadcast(docs.sparkSession, encoding)
    return with_arrow_columns(
        docs, [ids_col], "decoded string", lambda ids: [shared.value.decode(ids)]
    )


def _to_python_strings(texts: pa.Array) -> list[str]:
    raw_texts = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in raw_texts]


def _encode_texts(shared: Broadcast, texts: pa.Array) -> list[list[np.ndarray]]:
    return [list(map(shared.value.encode, _to_python_strings(texts)))]


def _split_into_leaves(leaf_bytes: int, texts: pa.Array) -> list[list[list[str]]]:
    """Split each text evenly by character count into a power-of-two number of leaves."""
    leaves = []
    for text, n_bytes in zip(
        _to_python_strings(texts), pc.binary_length(texts).to_pylist()
    ):
        n_leaves = 1 << ((n_bytes - 1) // leaf_bytes).bit_length()
        offsets = (len(text) * i // n_leaves for i in range(n_leaves + 1))
        leaves.append([text[start:end] for start, end in pairwise(offsets)])
    return [leaves]


def _merge_siblings(nodes: DataFrame, shared: Broadcast) -> DataFrame:
    """Merge each pair of sibling nodes into its parent, moving every tree up one level."""

    def concatenate_batch(
        left_ids: pa.Array, right_ids: pa.Array
    ) -> list[list[np.ndarray]]:
        children = (ids.to_numpy(zero_copy_only=False) for ids in (left_ids, right_ids))
        return [list(map(shared.value.concatenate, *children))]

    def get_child_tokens(parity: int):
        return first(
            when(col("place") % 2 == parity, col("token_ids")), ignorenulls=True
        )

    by_parent = nodes.groupBy("tree", shiftright("place", 1).alias("place"))
    pairs = by_parent.agg(
        get_child_tokens(0).alias("token_ids"), get_child_tokens(1).alias("right")
    )
    return with_arrow_columns(
        pairs, ["token_ids", "right"], _TOKEN_IDS_SCHEMA, concatenate_batch
    ).drop("right")
