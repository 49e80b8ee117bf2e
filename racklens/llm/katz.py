"""Distributed n-gram language model with Katz backoff, stored as Parquet tables.

    P(w | h) = discounted(c(h w)) / c(h)      if the n-gram was seen
             = backoff(h) * P(w | h')         otherwise; h' is h without its first word

Low counts are discounted using Good-Turing estimates. `backoff(h)` redistributes exactly the
discounted mass to the words unseen after `h`, so every context's probabilities sum to 1. The mass
discounted from the unigrams is the out-of-vocabulary probability. See Katz, "Estimation of
Probabilities from Sparse Data for the Language Model Component of a Speech Recognizer" (1987).

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end-of-text
token. Words are identified by a 63-bit hash.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from math import log10

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nvl,
    when,
    xxhash64,
)

from racklens import files
from racklens.llm import ngrams
from racklens.llm.ngrams import Codebook, LogProbTable, word_columns
from racklens.llm.tasks import broadcast
from racklens.operators.bounded import broadcast_if_small
from racklens.operators.joins import salted_join
from racklens.scratch import (
    materialize,
    materialize_counted,
    release_shuffles,
    temporary_folder,
    workspace,
)

# Maximum number of rows to broadcast per table, taking the highest counts first.
MAX_BROADCAST_ROWS = 500_000


class KatzModel:
    """Katz backoff model loaded from a folder written by `train_katz_model`.

    Each order has an `ngrams` table with `count` and `log_prob`, and a `contexts` table with
    `count` and `log_backoff`. Logarithms are base 10. The highest-order n-gram table is by far the
    largest, so it is written only once, with counts only. Scoring uses two lookups to get its
    discounted counts and context totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        self.order: int = metadata["order"]
        self.n_tokens: int = metadata["n_tokens"]
        self.n_types: int = metadata["n_types"]
        self.log_unknown: float = metadata["log_unknown"]
        self._head_counts: list[int] = metadata["head_counts"]
        self._discounts: list[float] = metadata["discounts"]

    def ngrams(self, order: int) -> DataFrame:
        """Return the n-gram table for the given order."""
        if order == 1 or order < self.order:
            return self._stored(order)
        discounted = _discounted_count(self._discounts)
        threshold = self._head_counts[order - 2]
        return _with_log_probs(
            self._stored(order), self.contexts(order), order, discounted, threshold
        )

    def contexts(self, order: int) -> DataFrame:
        """Return the context table for n-grams of the given order."""
        return self.spark.read.parquet(f"{self.folder}/contexts/order={order}")

    def score(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        baseline: bool = False,
    ) -> DataFrame:
        """Return each row's integer ID, `n_tokens` and `score` (the log probability of its text).

        With `baseline`, the same pass also computes `n_known`, the number of in-vocabulary tokens,
        and `base_score`, the score under a unigram model with add-one smoothing.

        Null text is treated as empty and has only the end-of-text token. Very long texts are
        processed in chunks. Every input row produces one output row scored on its own text, even if
        its ID is null or duplicated. Exact duplicates are scored once. Other columns are ignored.
        """
        df = docs.select(col(id_col).cast("long"), col(text_col).cast("string"))
        df = df.toDF("id", "text").withColumn("doc", col("id"))
        id_counts = df.groupBy(col("id").alias("shared_id")).count()
        dup_ids, n_dup_ids = materialize_counted(
            id_counts.filter("count > 1 OR shared_id IS NULL")
        )
        if not n_dup_ids:
            return self._score(df.drop("id"), baseline).withColumnRenamed("doc", id_col)
        dup_ids = broadcast_if_small(dup_ids)
        id_matches = expr("id <=> shared_id")
        unique = df.join(dup_ids, id_matches, "anti")
        dups = df.join(dup_ids, id_matches, "semi").withColumn(
            "doc", xxhash64("id", "text")
        )
        scores = self._score(unique.union(dups.distinct()).drop("id"), baseline)
        # The materialized row ID lets the salted join spread duplicate rows across partitions.
        id_map = unique.union(dups).select(
            "doc", "id", monotonically_increasing_id().alias("n")
        )
        scored = salted_join(materialize(id_map), scores, ["doc"])
        return scored.drop("doc", "n").withColumnRenamed("id", id_col)

    @cached_property
    def _codebook(self) -> Broadcast:
        return _read_codebook(self.spark, self.folder)

    def _stored(self, order: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/ngrams/order={order}")

    def _score(self, texts: DataFrame, baseline: bool) -> DataFrame:
        """Score texts that have a unique `doc` key."""
        word_cols = word_columns(self.order)
        top_order = self._stored(self.order)
        tables = [(word_cols, top_order, col("log_prob"))]
        if self.order > 1:
            tables = [
                (word_cols, top_order, F.log10(_discounted_count(self._discounts)))
            ]
            tables += [(word_cols[1:], self.contexts(self.order), -F.log10("total"))]
        is_baseline = f"table = {len(tables)}"
        aggs = ["sum(times) FILTER (WHERE table = 0) AS n_tokens"]
        aggs += [f"sum(log_prob) FILTER (WHERE NOT {is_baseline}) AS score"]
        if baseline:
            total = self.n_tokens + self.n_types + 1
            tables += [
                (word_cols[:1], self.ngrams(1), F.log10((col("count") + 1) / total))
            ]
            term = f"nvl(log_prob, times * {-log10(total)!r}D)"
            aggs += [
                f"sum(nvl2(log_prob, times, 0)) FILTER (WHERE {is_baseline}) AS n_known"
            ]
            aggs += [f"sum({term}) FILTER (WHERE {is_baseline}) AS base_score"]
        lookups = [self._lookup(*table) for table in tables]
        log_probs = _store(
            ngrams.sum_log_probs(texts, self._codebook, self.order, lookups)
        )
        unseen = log_probs.filter("table = 0 AND log_prob IS NULL").drop(
            "table", "log_prob"
        )
        backoff_terms = self._back_off(unseen, self.order).withColumn("table", lit(0))
        terms = log_probs.unionByName(backoff_terms, allowMissingColumns=True)
        return terms.groupBy("doc").agg(*map(expr, aggs))

    def _lookup(
        self, word_cols: list[str], table: DataFrame, log_prob: Column
    ) -> LogProbTable:
        table = table.withColumn("log_prob", log_prob)
        is_hot_key = col("count") >= self._head_counts[len(word_cols) - 1]
        return LogProbTable(word_cols, table, table.filter(is_hot_key))

    def _back_off(self, unseen: DataFrame, order: int) -> DataFrame:
        """Return the backoff `log_prob` terms per `doc` for n-grams unseen at this order."""

        def weighted_terms(df: DataFrame, log_prob: Column) -> DataFrame:
            return df.select("doc", (col("times") * log_prob).alias("log_prob"))

        if order == 1:
            return weighted_terms(unseen, lit(self.log_unknown))
        word_cols = word_columns(order)
        threshold = self._head_counts[order - 2]
        contexts = self.contexts(order)
        if order == self.order:
            # `_score` divides every token by its context total; undo that for unseen n-grams.
            contexts = contexts.withColumn(
                "log_backoff", col("log_backoff") + F.log10("total")
            )
        weights = _skew_join(unseen, contexts, word_cols[1:], "log_backoff", threshold)
        lower_df = _skew_join(
            unseen, self.ngrams(order - 1), word_cols[:-1], "log_prob", threshold
        )
        lower_df = _store(lower_df.drop(word_cols[-1]))
        return (
            weighted_terms(weights, coalesce("log_backoff", lit(0.0)))
            .union(weighted_terms(lower_df, col("log_prob")))
            .union(
                self._back_off(
                    lower_df.filter("log_prob IS NULL").drop("log_prob"), order - 1
                )
            )
        )


def train_katz_model(
    docs: DataFrame,
    text_col: str = "text",
    order: int = 2,
    max_discounted: int = 5,
    folder: str | None = None,
    head_rows: int = MAX_BROADCAST_ROWS,
) -> KatzModel:
    """Train a Katz backoff model on all n-grams of up to `order` words and write it to `folder`.

    Counts up to `max_discounted` are discounted. A context with no discounted mass gets one
    pseudocount for unseen events, so no text has probability 0. Nothing is pruned: `head_rows` only
    controls which lookups are broadcast. Without `folder`, the model is stored in a temporary
    folder for the lifetime of the application.

    Null text is treated as empty, and duplicate rows are each counted. With empty input, every
    token is out of vocabulary and has probability 1.
    """
    spark = docs.sparkSession
    folder = folder or temporary_folder(docs.sparkSession)
    texts = docs.select(col(text_col).cast("string").alias("text"))
    with workspace(spark):
        vocab = _store(ngrams.count_words(texts))
        n_tokens, n_types = vocab.agg(nvl(F.sum("count"), lit(0)), F.count("*")).first()
        freqs = {1: _count_frequencies(vocab, max_discounted)}
        top_words = vocab.dropna().filter(
            col("count") >= _hot_key_threshold(freqs[1], head_rows)
        )
        top_words.write.parquet(f"{folder}/codebook")
        codebook = _read_codebook(spark, folder)

        counts = {1: _store(ngrams.code_words(vocab, codebook))}
        for n in range(order, 1, -1):
            if n == order:
                ngram_df = ngrams.count_ngrams(texts, codebook, n, n_tokens)
                counts[n] = _store(ngram_df, f"{folder}/ngrams/order={n}")
            else:
                ngram_df = (
                    counts[n + 1]
                    .groupBy(word_columns(n))
                    .agg(F.sum("count").alias("count"))
                )
                counts[n] = _store(ngram_df)
            freqs[n] = _count_frequencies(counts[n], max_discounted)
        discounts = {n: good_turing_discounts(freqs[n], max_discounted) for n in freqs}
        thresholds = [
            _hot_key_threshold(freqs[n], head_rows) for n in range(1, order + 1)
        ]

        discounted = _discounted_count(discounts[1])
        totals = (
            counts[1]
            .agg(*_context_sums(discounted))
            .select(*_reserve_backoff_mass())
            .first()
        )
        log_prob = F.log10(discounted / totals["total"])
        lower_df = _store(
            counts[1].withColumn("log_prob", log_prob), f"{folder}/ngrams/order=1"
        )
        for n in range(2, order + 1):
            order_args = n, _discounted_count(discounts[n]), thresholds[n - 2]
            contexts = _build_contexts(counts[n], lower_df, *order_args)
            contexts = _store(contexts, f"{folder}/contexts/order={n}")
            if n < order:
                lower_df = _with_log_probs(counts[n], contexts, *order_args)
                lower_df = _store(lower_df, f"{folder}/ngrams/order={n}")
    metadata = {
        "order": order,
        "n_tokens": n_tokens,
        "n_types": n_types,
        "log_unknown": log10(totals["freed"] / totals["total"]),
        "head_counts": thresholds,
        "discounts": discounts[order],
    }
    files.write_text_atomically(spark, folder, "model.json", json.dumps(metadata))
    return KatzModel(spark, folder)


def good_turing_discounts(
    count_freqs: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Compute Katz discount factors for counts 1, 2, ... from the number of n-grams per count.

    Small or repetitive corpora can yield factors outside (0, 1]. In that case the cutoff is lowered
    until all factors are valid. If no cutoff works, no counts are discounted.
    """
    n = [count_freqs.get(count, 0) for count in range(max_discounted + 2)]
    for cutoff in range(max_discounted, 1, -1):
        if not all(n[1 : cutoff + 1]) or (cutoff + 1) * n[cutoff + 1] >= n[1]:
            continue
        correction = (cutoff + 1) * n[cutoff + 1] / n[1]
        ratios = ((r + 1) * n[r + 1] / (r * n[r]) for r in range(1, cutoff + 1))
        factors = [(ratio - correction) / (1 - correction) for ratio in ratios]
        if all(0 < factor <= 1 for factor in factors):
            return factors
    return []


def _build_contexts(
    counts: DataFrame,
    lower_df: DataFrame,
    order: int,
    discounted: Column,
    threshold: int,
) -> DataFrame:
    """Build the context table for `order` from its counts and the next lower-order n-grams."""
    word_cols = word_columns(order)
    seen_mass = F.sum("prob").alias("covered")
    lower_df = lower_df.withColumn("prob", F.pow(10, "log_prob"))
    sums = (
        _skew_join(counts, lower_df, word_cols[:-1], "prob", threshold)
        .groupBy(word_cols[1:])
        .agg(*_context_sums(discounted), seen_mass)
        .select(*word_cols[1:], "count", "covered", *_reserve_backoff_mass())
    )
    # `covered` excludes the out-of-vocabulary mass, so it can only reach 1 through rounding error.
    unseen_mass = greatest(1 - col("covered"), lit(2.0**-53))
    contexts = sums.withColumn(
        "log_backoff", F.log10(col("freed") / col("total") / unseen_mass)
    )
    return contexts.drop("covered", "freed")


def _with_log_probs(
    counts: DataFrame,
    contexts: DataFrame,
    order: int,
    discounted: Column,
    threshold: int,
) -> DataFrame:
    word_cols = word_columns(order)
    df = _skew_join(counts, contexts, word_cols[1:], "total", threshold)
    return df.select(
        *word_cols, "count", F.log10(discounted / col("total")).alias("log_prob")
    )


def _skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    threshold: int,
) -> DataFrame:
    """Left join `value_col` from `lookup_df` without shuffling rows that have a hot key.

    Entries with a count of at least `threshold` are bounded in number and are broadcast. Every
    other key accounts for fewer training tokens than that, so none of them causes skew.
    """
    is_hot_key = col("count") >= threshold
    hot_df = F.broadcast(lookup_df.filter(is_hot_key).select(*keys, value_col))
    cold_df = lookup_df.filter(~is_hot_key).select(*keys, value_col)
    return df.join(hot_df, keys).union(
        df.join(hot_df, keys, "anti").join(cold_df, keys, "left")
    )


def _count_frequencies(counts: DataFrame, max_discounted: int) -> dict[int, int]:
    """Return the number of n-grams per count, with log-scale buckets above the discount range."""
    rounded = floor(F.pow(1.1, floor(log(1.1, "count"))))
    bucket = least("count", greatest(rounded, lit(max_discounted + 2)))
    histogram = counts.groupBy(bucket).agg(F.min("count"), F.count("*"))
    return {min_count: size for _, min_count, size in histogram.collect()}


def _hot_key_threshold(count_freqs: Mapping[int, int], head_rows: int) -> int:
    """Return the lowest count that at most `head_rows` n-grams meet or exceed."""
    threshold, n_rows = 2**63 - 1, 0
    for count in sorted(count_freqs, reverse=True):
        n_rows += count_freqs[count]
        if n_rows <= head_rows:
            threshold = count
    return threshold


def _discounted_count(discounts: Sequence[float]) -> Column:
    factors = [*discounts, 1.0]
    index = least("count", lit(len(factors))).cast("int")
    return col("count") * element_at(lit(factors), index)


def _context_sums(discounted: Column) -> list[Column]:
    return [
        F.sum("count").alias("count"),
        F.sum(col("count") - discounted).alias("discounts"),
    ]


def _reserve_backoff_mass() -> list[Column]:
    """Return a context's `total` and backoff mass `freed`, adding a pseudocount if it has none."""
    pseudocount = when(col("discounts") > 0, 0).otherwise(1)
    total, backoff_mass = (
        nvl(name, lit(0)) + pseudocount for name in ("count", "discounts")
    )
    return [total.alias("total"), backoff_mass.alias("freed")]


def _read_codebook(spark: SparkSession, folder: str) -> Broadcast:
    top_words = spark.read.parquet(f"{folder}/codebook").toArrow()
    ranked = top_words.sort_by([("count", "descending"), ("hash", "ascending")])
    return broadcast(spark, Codebook(ranked["hash"].to_numpy()))


def _store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet and release shuffle files, which can be as big as the corpus."""
    spark = df.sparkSession
    path = path or f"{temporary_folder(df.sparkSession)}/rows"
    # Cardinality is too high for dictionary encoding to be worth the extra write time.
    options = {
        "parquet.enable.dictionary": False,
        "parquet.compression.codec.zstd.level": 1,
    }
    df.write.options(**options).parquet(path, compression="zstd")
    release_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)
