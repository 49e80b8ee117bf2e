"""Pattern-based bootstrapping: expand a seed set using the contexts its instances appear in.

Patterns and instances form a bipartite graph. In each round, a pattern's confidence is the fraction
of its instances that are known, weighted by their own confidence. Unlabeled instances of trusted
patterns are accepted and provide support for further patterns in the next round. An instance's
confidence is lower than the precision of the pattern that extracted it, so confidence decays with
distance from the seeds. See Agichtein and Gravano, "Snowball" (2000).

Both steps are a join and an aggregation over all edges. Edges are *distinct* (pattern, instance)
pairs, so a passage duplicated a million times counts only once.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    struct,
    when,
    xxhash64,
)

from racklens.operators.joins import salted_join
from racklens.scratch import (
    materialize,
    materialize_counted,
    temporary_folder,
    workspace,
)


@dataclass(frozen=True)
class BootstrapThresholds:
    """Thresholds for trusting a pattern and accepting an instance.

    A pattern needs `min_support` known instances and `min_confidence`, with `n_doubts` added to the
    confidence denominator as a smoothing pseudocount. An instance needs a trusted pattern in at
    least a `min_coverage` fraction of its distinct contexts. This prevents a common round number
    from being accepted just because it followed "phone" once.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    n_doubts: float = 1.0
    min_coverage: float = 0.2
    max_rounds: int = 4

    def __post_init__(self):
        if self.max_rounds < 1:
            raise ValueError("bootstrapping takes one round at least")


@dataclass(frozen=True)
class BootstrapResult:
    """The patterns and instances discovered by bootstrapping.

    `patterns` holds the patterns trusted in the final round: `pattern`, `n_known`, `n_instances`
    and `confidence`. `instances` holds the new instances: `instance`, `confidence`, the best
    `pattern` that extracted it, and `generation`, the 1-based round in which it was accepted.
    """

    patterns: DataFrame
    instances: DataFrame


def bootstrap(
    mentions: DataFrame, thresholds: BootstrapThresholds = BootstrapThresholds()
) -> BootstrapResult:
    """Bootstrap from mentions with columns `instance`, `patterns` (context array) and `is_seed`.

    `is_seed` must be the same for all mentions of an instance. Null means unlabeled; false marks a
    negative example, which counts against its patterns and is never accepted. Iteration stops when
    a round adds nothing. Ties go to the pattern that sorts last. Empty input yields empty results.
    """
    spark = mentions.sparkSession
    temp_dir = temporary_folder(mentions.sparkSession)
    is_unlabeled = col("is_seed").isNull()
    seed_confidence = when(col("is_seed"), 1.0)
    contexts = mentions.select(
        "instance", "patterns", is_unlabeled, seed_confidence
    ).distinct()
    contexts = contexts.toDF("instance", "patterns", "is_open", "belief")
    generations = []
    with workspace(spark):
        for iteration in range(1, thresholds.max_rounds + 1):
            contexts = materialize(contexts)
            patterns = materialize(
                _select_trusted_patterns(contexts, thresholds),
                f"{temp_dir}/patterns-{iteration}",
            )
            new_instances = _select_confident_instances(contexts, patterns, thresholds)
            new_instances, n_new = materialize_counted(
                new_instances, f"{temp_dir}/instances-{iteration}"
            )
            generations.append(new_instances.withColumn("generation", lit(iteration)))
            if not n_new:
                break
            contexts = _update_beliefs(contexts, new_instances)
    return BootstrapResult(patterns, reduce(lambda acc, df: acc.union(df), generations))


def _select_trusted_patterns(
    contexts: DataFrame, thresholds: BootstrapThresholds
) -> DataFrame:
    # Round so that floating-point summation order does not decide borderline cases.
    confidence = F.round(F.sum("belief") / (count("*") + thresholds.n_doubts), 6)
    return (
        contexts.select(explode("patterns").alias("pattern"), "instance", "belief")
        .distinct()
        .groupBy("pattern")
        .agg(
            count("belief").alias("n_known"),
            count("*").alias("n_instances"),
            confidence.alias("confidence"),
        )
        .filter(col("n_known") >= thresholds.min_support)
        .filter(col("confidence") >= thresholds.min_confidence)
    )


def _select_confident_instances(
    contexts: DataFrame, patterns: DataFrame, thresholds: BootstrapThresholds
) -> DataFrame:
    context_hash = xxhash64("patterns")
    pattern = explode_outer("patterns")
    edges = contexts.filter("is_open").select("instance", context_hash, pattern)
    edges = edges.toDF("instance", "context", "pattern")
    scored_pattern = when(
        col("confidence").isNotNull(), struct("confidence", "pattern")
    )
    return (
        salted_join(
            edges, patterns.select("pattern", "confidence"), ["pattern"], "left"
        )
        .groupBy("instance", "context")
        .agg(F.max(scored_pattern).alias("vote"))
        .groupBy("instance")
        .agg(
            F.max("vote").alias("best"), (count("vote") / count("*")).alias("coverage")
        )
        .filter(col("best").isNotNull() & (col("coverage") >= thresholds.min_coverage))
        .select("instance", "best.*")
    )


def _update_beliefs(contexts: DataFrame, new_instances: DataFrame) -> DataFrame:
    joined = salted_join(
        contexts, new_instances.select("instance", "confidence"), ["instance"], "left"
    )
    is_unlabeled = col("is_open") & col("confidence").isNull()
    updated_columns = {
        "belief": coalesce("belief", "confidence"),
        "is_open": is_unlabeled,
    }
    return joined.withColumns(updated_columns).drop("confidence")
