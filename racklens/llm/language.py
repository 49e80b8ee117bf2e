"""Language identification using unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every subword piece. The forward algorithm sums a text's
likelihood over all possible segmentations, so no tokenizer's segmentation biases the result towards
a language. The probabilities are trained by expectation-maximisation over the same sums. An extra
model with a uniform distribution over pieces represents languages not seen in training.

Texts are split into lowercase words, each prefixed with a space; ASCII digits and punctuation only
act as delimiters. Pieces never cross word boundaries, so the likelihood is a product over words,
and each task computes it once per distinct word in a block of texts.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from racklens import files
from racklens.llm.arrays import (
    WordChunk,
    build_byte_classes,
    flatten_text_bytes,
    slice_by_budget,
    run_bounds,
    split_words,
)
from racklens.llm.sampling import bounded_sample
from racklens.llm.tasks import (
    Batches,
    with_arrow_columns,
    broadcast,
    lent,
    map_batches,
    sum_vectors,
    text_blocks,
)
from racklens.scratch import materialize, workspace

UNDETERMINED = "und"

# Prior odds that a text is in a language not seen in training.
FOREIGN_ODDS = 0.001

_WORD_BYTE_CLASSES = build_byte_classes(rb"[a-z\x80-\xff]")

# Size budget for one lattice: word bytes times the number of languages.
_LATTICE_CELLS = 1 << 18


class PieceTrie:
    """Trie that finds all occurrences of all pieces, vectorized over start offsets."""

    def __init__(self, pieces: Sequence[bytes]):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if any(bytes([byte]) not in piece_ids for byte in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.pieces = pieces
        self.n_pieces = len(pieces)
        self.longest = max(map(len, pieces))
        self._steps = pd.Index(
            [-1] + [nodes[p[:-1]] * 256 + p[-1] for p in prefixes[1:]]
        )
        self._piece_at = np.array([piece_ids.get(prefix, -1) for prefix in prefixes])

    def occurrences(self, data: np.ndarray, max_end: np.ndarray) -> np.ndarray:
        """Return rows of starts, ends and piece IDs. A match at `i` must end by `max_end[i]`."""
        start = end = np.arange(len(data))
        node, matches = np.zeros_like(start), []
        while len(start):
            node = self._steps.get_indexer(node * 256 + data[end])
            end = end + 1
            piece = np.where(node > 0, self._piece_at[node], -1)
            terminal = np.flatnonzero(piece >= 0)
            matches.append([start[terminal], end[terminal], piece[terminal]])
            active = np.flatnonzero((node > 0) & (end < max_end[start]))
            start = start[active]
            end = end[active]
            node = node[active]
        return np.concatenate(matches, axis=1)


class Lattice:
    """Segmentation lattice for a batch of words: one state per byte boundary, one edge per piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array, lead: str = " "):
        data, bounds = flatten_text_bytes(pc.binary_replace_slice(words, 0, 0, lead))
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(bounds))
        start, end, self.piece = trie.occurrences(data, bounds[1:][byte_to_word])
        self.word = byte_to_word[start]
        self.source, self.target = start + self.word, end + self.word
        self.final = bounds[1:] + np.arange(len(words))
        self._bytes_read, self._bytes_left = (
            end - bounds[self.word],
            bounds[1:][self.word] - start,
        )

    def forward(
        self, weights: np.ndarray, boundary: np.ndarray = np.zeros((1, 1))
    ) -> np.ndarray:
        """Return the forward log probability of each state; `weights` has one row per edge.

        If a single word continues from a previous lattice, `boundary` sets the first states.
        """
        alpha = np.zeros((self.final[-1] + 1, weights.shape[1]))
        alpha[: len(boundary)] = boundary
        edges = (self.source, self.target, self._bytes_read, weights)
        edge_mask = self.target >= len(boundary) if len(boundary) > 1 else slice(None)
        return self._sweep(alpha, *(column[edge_mask] for column in edges))

    def backward(
        self, weights: np.ndarray, boundary: np.ndarray = np.zeros((1, 1))
    ) -> np.ndarray:
        """Return the backward log probability from each state to the end of its word.

        If a single word continues into the next lattice, `boundary` sets the last states.
        """
        beta = np.zeros((self.final[-1] + 1, weights.shape[1]))
        beta[-len(boundary) :] = boundary
        edges = (self.target, self.source, self._bytes_left, weights)
        edge_mask = (
            self.source < len(beta) - len(boundary)
            if len(boundary) > 1
            else slice(None)
        )
        return self._sweep(beta, *(column[edge_mask] for column in edges))

    @staticmethod
    def _sweep(log_sums, source, target, step, weights) -> np.ndarray:
        """Accumulate path probabilities in log space, one byte per step, vectorized over words."""
        order = np.argsort(step * len(log_sums) + target, kind="stable")
        source = source[order]
        target = target[order]
        weights = weights.take(order, axis=0)
        offsets = run_bounds(target)
        for low, high in pairwise(run_bounds(step[order[offsets[:-1]]]).tolist()):
            edges = slice(offsets[low], offsets[high])
            groups = offsets[low:high]
            path_scores = log_sums.take(source[edges], axis=0) + weights[edges]
            log_sums[target[groups]] = np.logaddexp.reduceat(
                path_scores, groups - groups[0]
            )
        return log_sums


class LongWord:
    """A word too long for one lattice, such as a passage in a script without spaces.

    The word is split into chunks that overlap enough to fit the longest piece, and the values of
    the overlapping states carry over between chunks. `log_probs` has one row per piece.
    """

    def __init__(self, trie: PieceTrie, word: bytes, log_probs: np.ndarray):
        self._trie = trie
        self._word = b" " + word
        self._log_probs = log_probs
        self._starts = range(0, len(self._word), _lattice_bytes(log_probs.shape[1]))
        self._handed_on = [np.zeros((1, log_probs.shape[1]))]
        for start in self._starts:
            lattice, weights = self._stretch(start)
            alpha = lattice.forward(weights, self._handed_on[-1])
            self._handed_on.append(alpha[-trie.longest :].copy())
        self.log_likelihoods = self._handed_on.pop()[-1]

    def expected_counts(self) -> np.ndarray:
        """Return each piece's expected count over all segmentations, for a single language."""
        counts = np.zeros(self._trie.n_pieces)
        next_beta = np.zeros((1, 1))
        for start, prev_alpha in zip(reversed(self._starts), reversed(self._handed_on)):
            lattice, weights = self._stretch(start)
            alpha = lattice.forward(weights, prev_alpha)
            beta = lattice.backward(weights, next_beta)
            scores = alpha[lattice.source] + weights + beta[lattice.target]
            mask = lattice.target >= len(prev_alpha)
            np.add.at(
                counts,
                lattice.piece[mask],
                np.exp(scores[mask, 0] - self.log_likelihoods),
            )
            next_beta = beta[: len(prev_alpha)]
        return counts

    def _stretch(self, start: int) -> tuple[Lattice, np.ndarray]:
        chunk = self._word[
            max(0, start - self._trie.longest + 1) : start + self._starts.step
        ]
        lattice = Lattice(self._trie, pa.array([chunk]), lead="")
        return lattice, self._log_probs.take(lattice.piece, axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language priors and piece probabilities (one row per piece), stored as natural logs."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods with shape (n_texts, n_languages)."""
        totals = np.zeros((len(self.languages), len(texts)))
        for words in _words(texts):
            text_indices, word_scores = words.rows(), self._by_word(words.distinct)
            totals += [
                np.bincount(text_indices, row[words.index], len(texts))
                for row in word_scores
            ]
        return totals.T

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely trained language and its posterior (low if none fits)."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        log_joint = (
            self._with_foreign.log_likelihoods(texts) + self._with_foreign.log_priors
        )
        known_log_joint = log_joint[:, :-1]
        posterior = np.exp(
            known_log_joint.max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        predictions = np.array(self.languages, object)[known_log_joint.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )

    def _by_word(self, words: pa.Array) -> np.ndarray:
        """Return log likelihoods with shape (n_languages, n_words)."""
        result = np.empty((len(self.languages), len(words)))
        for indices, lattice in _build_lattices(self.trie, words, len(self.languages)):
            weights = self.log_probs.take(lattice.piece, axis=0)
            result[:, indices] = lattice.forward(weights)[lattice.final].T
        for index, word in _iter_long_words(words, len(self.languages)):
            result[:, index] = LongWord(self.trie, word, self.log_probs).log_likelihoods
        return result

    @cached_property
    def _with_foreign(self) -> "LanguageModel":
        uniform = np.full((self.trie.n_pieces, 1), -np.log(self.trie.n_pieces))
        log_priors = np.append(self.log_priors, np.log(FOREIGN_ODDS))
        log_probs = np.hstack([self.log_probs, uniform])
        return LanguageModel(
            self.trie, [*self.languages, UNDETERMINED], log_priors, log_probs
        )


def train_language_model(
    labelled_df: DataFrame,
    pieces: Sequence[bytes],
    text_col: str = "text",
    label_col: str = "lang",
    rows_per_language: int = 2500,
    n_iterations: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 500,
) -> LanguageModel:
    """Train on a sample of at most `rows_per_language` distinct texts per language.

    Texts are deduplicated, and there is no limit on word length. Rows with a null text or label are
    dropped; if no rows remain, the model has no languages. The model takes 8 bytes per piece per
    language, so exceeding `max_languages` raises an error.

    Each language is interpolated with a shared background distribution with weight `smoothing`, so
    unseen pieces neither rule out nor favour a low-resource language.
    """
    spark = labelled_df.sparkSession
    trie = PieceTrie(pieces)
    df = labelled_df.select(col(text_col).cast("string"), col(label_col).cast("string"))
    with workspace(spark):
        sample = bounded_sample(
            df.toDF("text", "lang"), rows_per_language, "lang", max_languages
        )
        sample = sample.dropna()
        sizes = dict(sorted(sample.groupBy("lang").count().collect()))
        log_priors = np.log([size / sum(sizes.values()) for size in sizes.values()])
        shape = (trie.n_pieces, len(sizes))
        model = LanguageModel(
            trie, list(sizes), log_priors, np.full(shape, -np.log(trie.n_pieces))
        )
        if not sizes:
            return model
        word_counts = map_batches(
            sample, _count_words, "lang string, word binary, times long"
        )
        words = materialize(
            word_counts.groupBy("lang", "word").agg(F.sum("times").alias("times"))
        )
        for _ in range(n_iterations):
            with lent(spark, model) as broadcast_model:
                e_step = partial(_expected_counts, broadcast_model)
                counts = (
                    sum_vectors(words, model.log_probs.size, e_step).reshape(shape)
                    + 1e-9
                )
            mle = counts / counts.sum(axis=0)
            background = (mle.mean(axis=1, keepdims=True) + 1 / trie.n_pieces) / 2
            model = replace(
                model, log_probs=np.log((1 - smoothing) * mle + smoothing * background)
            )
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and its probability `score`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. A text in a language not seen in training scores near 0. Ties resolve to the first
    language in sorted order. All rows are preserved, including duplicates, and existing columns
    with the same names are overwritten. Does not trigger a shuffle.
    """
    model_bc = broadcast(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return with_arrow_columns(
        docs, [text_col], schema, lambda texts: model_bc.value.predict(texts)
    )


def save_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a model and its vocabulary. Raises an error if `folder` already contains a model."""
    payload = {
        "languages": model.languages,
        "log_priors": model.log_priors.tolist(),
        "pieces": [piece.hex() for piece in model.trie.pieces],
        "log_probs": model.log_probs.tolist(),
    }
    files.write_text_atomically(spark, folder, "model.json", json.dumps(payload))


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model written by `save_model`."""
    payload = json.loads(files.read_text(spark, f"{folder}/model.json"))
    trie = PieceTrie(list(map(bytes.fromhex, payload["pieces"])))
    log_priors = np.array(payload["log_priors"])
    log_probs = np.array(payload["log_probs"])
    return LanguageModel(trie, payload["languages"], log_priors, log_probs)


def _words(texts: pa.Array) -> Iterator[WordChunk]:
    return split_words(pc.utf8_lower(texts), _WORD_BYTE_CLASSES)


def _lattice_bytes(n_languages: int) -> int:
    return max(1, _LATTICE_CELLS // n_languages)


def _build_lattices(
    trie: PieceTrie, words: pa.Array, n_languages: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word indices, lattice) pairs for all words not handled by `_iter_long_words`."""
    lengths = pc.binary_length(words).to_numpy()
    short_indices = np.flatnonzero(lengths <= _lattice_bytes(n_languages))
    for chunk in slice_by_budget(
        lengths[short_indices] + 1, _lattice_bytes(n_languages)
    ):
        yield short_indices[chunk], Lattice(trie, words.take(short_indices[chunk]))


def _iter_long_words(words: pa.Array, n_languages: int) -> Iterator[tuple[int, bytes]]:
    indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() > _lattice_bytes(n_languages)
    )
    return ((index, words[index].as_py()) for index in indices.tolist())


def _count_words(batches: Batches) -> Batches:
    for block in text_blocks(batches):
        languages = block["lang"].dictionary_encode()
        for words in _words(block["text"]):
            lang_ids = languages.indices.to_numpy().astype(np.int64)[words.rows()]
            pairs, counts = np.unique(lang_ids << 32 | words.index, return_counts=True)
            lang = languages.dictionary.take(pairs >> 32)
            word = words.distinct.take(pairs % 2**32)
            yield pa.record_batch(
                {"lang": lang, "word": word.cast(pa.binary()), "times": counts}
            )


def _expected_counts(shared: Broadcast, batches: Batches) -> Iterator[np.ndarray]:
    """E-step: yield piece counts per language, weighting each segmentation by its probability."""
    model = shared.value
    for batch in batches:
        lang_ids = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        freqs = batch["times"].to_numpy()
        for indices, lattice in _build_lattices(
            model.trie, batch["word"], n_languages=1
        ):
            flat_idx = (
                lattice.piece * len(model.languages) + lang_ids[indices][lattice.word]
            )
            weights = model.log_probs.reshape(-1, 1)[flat_idx]
            alpha = lattice.forward(weights)
            beta = lattice.backward(weights)
            scores = alpha[lattice.source] + weights + beta[lattice.target]
            posterior = np.exp(scores - alpha[lattice.final][lattice.word]).ravel()
            yield np.bincount(
                flat_idx, posterior * freqs[indices][lattice.word], model.log_probs.size
            )
        for index, word in _iter_long_words(batch["word"], n_languages=1):
            long_word = LongWord(
                model.trie, word, model.log_probs[:, [lang_ids[index]]]
            )
            counts = np.zeros(model.log_probs.shape)
            counts[:, lang_ids[index]] = freqs[index] * long_word.expected_counts()
            yield counts
