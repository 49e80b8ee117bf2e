"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).

Words are runs of alphanumeric characters or of symbols, with case preserved, because all-caps text
and symbol noise are useful signals. A word identical to the previous one is replaced by a repeat
marker, so texts with repeated words share n-grams. Each feature value is the square root of its
relative frequency in the text, which gives short and long texts the same L2 norm.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from racklens import files
from racklens.llm.arrays import WordChunk, build_byte_classes, mix, split_words
from racklens.llm.sampling import bounded_sample
from racklens.llm.tasks import (
    Batches,
    with_arrow_columns,
    broadcast,
    lent,
    sum_vectors,
    text_blocks,
)
from racklens.scratch import workspace

_WORD_BYTES = build_byte_classes(rb"[\w\x80-\xff]", rb"\S")
_REPEAT_MARKER = 1

# Distinct row-major cell indices of a matrix, and the count for each.
_Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of up to `max_n` words hashed to `2 ** n_bits` buckets, plus a final bias feature."""

    n_bits: int = 18
    max_n: int = 2

    @property
    def size(self) -> int:
        return (1 << self.n_bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorize texts into a sparse COO matrix: sorted row ids, feature ids and values."""
        # Overlap by one word more than an n-gram's context, as its first word may be a repeat.
        chunks = split_words(texts, _WORD_BYTES, overlap=self.max_n)
        cells, counts = reduce(_add_counts, map(self._count, chunks))
        row_ids, feature_ids = np.divmod(cells, self.size)
        n_ngrams = np.bincount(row_ids, counts) - 1
        values = np.sqrt(counts / np.maximum(n_ngrams, 1)[row_ids])
        return row_ids, feature_ids, np.where(feature_ids == self.size - 1, 1.0, values)

    def _count(self, chunk: WordChunk) -> _Counts:
        """Count n-grams ending in the chunk's new words, plus a bias for each text ending in it."""
        row_ids = chunk.rows()
        hashes = chunk.distinct_hashes()[chunk.index]
        hashes[1:][
            (np.diff(chunk.index) == 0) & (np.diff(row_ids) == 0)
        ] = _REPEAT_MARKER
        cells = [(np.array(chunk.ending, np.int64) + 1) * self.size - 1]
        ngrams = hashes
        for n in range(1, self.max_n + 1):
            start_row_ids = row_ids[: len(ngrams)]
            count_mask = start_row_ids == row_ids[n - 1 :]
            count_mask[: max(0, chunk.n_repeated - n + 1)] = False
            buckets = (ngrams >> (64 - self.n_bits)).astype(np.int64)
            cells.append((start_row_ids * self.size + buckets)[count_mask])
            ngrams = mix(ngrams[:-1], hashes[n:])
        return np.unique(np.concatenate(cells), return_counts=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-feature learning rate `alpha / (beta + sqrt(n))` and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularized weights from the sums of adjusted (`z`) and squared (`n`) gradients."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self,
        state: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: int,
        importance: float = 1.0,
    ) -> None:
        """Update `state` in place from one example. The rows of `state` are `z` and `n`."""
        z, n = state.take(features, axis=1)
        weights = self.weights(z, n)
        gradient = importance * (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, features] = z + gradient - sigma * weights, n + gradient**2


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per feature."""

    features: HashedNgrams
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using a sparse dot product."""
        row_ids, feature_ids, values = self.features.of(texts)
        return _sigmoid(np.bincount(row_ids, self.weights[feature_ids] * values))


def train_quality_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
    rows_per_shard: int = 2500,
    n_epochs: int = 3,
    features: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on a stratified sample of at most `max_rows` distinct labelled texts, half per label.

    The sample is reweighted to match the label distribution of the input, duplicates included. For
    example, a few junk texts that make up half of a corpus are all sampled, then oversampled to
    appear as often as all other texts combined.

    Each epoch reshuffles the sample into shards. Every shard starts from the shared state and
    trains one example at a time, then the state deltas are averaged. Shard assignment and order are
    derived from text hashes, so neither input partitioning nor task retries affect the model.

    Rows whose label is not 0 or 1 are skipped, and null texts are treated as empty. If there are no
    labelled rows, all weights are 0.
    """
    spark = labelled_docs.sparkSession
    train_df = labelled_docs.select(
        col(text_col).cast("string"), col(label_col).try_cast("int")
    )
    train_df = train_df.toDF("text", "label").filter("label IN (0, 1)")
    state = np.zeros((2, features.size))
    with workspace(spark):
        examples, n_examples = _reweight_by_label(
            bounded_sample(train_df, max_rows // 2, "label"), train_df
        )
        n_shards = max(1, ceil(n_examples / rows_per_shard))
        for epoch in range(n_epochs):
            shuffle_key = xxhash64("text", "label", "showing", lit(epoch))
            shards = examples.repartitionById(
                n_shards, pmod(shuffle_key, n_shards).cast("int")
            )
            with lent(spark, state) as broadcast_state:
                train_fn = partial(_train_shard, features, learner, broadcast_state)
                deltas = sum_vectors(
                    shards.sortWithinPartitions(shuffle_key), state.size, train_fn
                )
            state = state + deltas.reshape(state.shape) / n_shards
    return QualityModel(features, learner.weights(*state))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1 computed over each full text.

    Null or empty texts are scored on the bias alone, and a model trained on no data returns 0.5.
    All rows are preserved, including duplicates, and an existing `score` column is overwritten. No
    shuffle is needed.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    return with_arrow_columns(
        docs,
        [text_col],
        "score double",
        lambda texts: [broadcast_model.value.scores(texts)],
    )


def save_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save a model for scoring unlabelled corpora. Raises if `folder` already contains one."""
    payload = {"features": asdict(model.features), "weights": model.weights.tolist()}
    files.write_text_atomically(spark, folder, "model.json", json.dumps(payload))


def load_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load the model that `save_model` wrote to `folder`."""
    payload = json.loads(files.read_text(spark, f"{folder}/model.json"))
    return QualityModel(
        HashedNgrams(**payload["features"]), np.array(payload["weights"])
    )


def _reweight_by_label(
    sample_df: DataFrame, full_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the oversampled examples and their count, which is at most twice the sample size.

    `showing` numbers the copies of a text. Each copy has an `importance` weight, about 1 or less,
    that makes the weighted label distribution exactly match `full_df`.
    """
    total_counts, sample_counts = (
        dict(df.groupBy("label").count().collect()) for df in (full_df, sample_df)
    )
    scale = sum(sample_counts.values()) / max(1, sum(total_counts.values()))
    weights = [
        scale * total_counts.get(label, 0) / sample_counts.get(label, 1)
        for label in (0, 1)
    ]
    copies_per_label = [max(1, round(weight)) for weight in weights]
    weight, n_copies = (
        lit(values)[col("label")] for values in (weights, copies_per_label)
    )
    examples = sample_df.withColumns(
        {
            "importance": weight / n_copies,
            "showing": explode(sequence(lit(1), n_copies)),
        }
    )
    return examples, sum(
        copies_per_label[label] * count for label, count in sample_counts.items()
    )


def _add_counts(left: _Counts, right: _Counts) -> _Counts:
    cells, counts = map(np.concatenate, zip(left, right))
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, counts)


def _sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def _train_shard(
    features: HashedNgrams, learner: Ftrl, start: Broadcast, batches: Batches
) -> Iterator[np.ndarray]:
    """Run one training pass over a shard and yield the state delta."""
    state = start.value.copy()
    for block in text_blocks(batches):
        row_ids, feature_ids, values = features.of(block["text"])
        offsets = row_ids.searchsorted(np.arange(1, len(block)))
        targets = block["label"].tolist(), block["importance"].tolist()
        for example in zip(
            np.split(feature_ids, offsets), np.split(values, offsets), *targets
        ):
            learner.update(state, *example)
    yield state - start.value
