import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from racklens.llm import jobs
from racklens.llm.quality import Ftrl, HashedNgrams, score_quality, train_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support.compare import assert_same_rows


def test_ftrl_without_regularization_matches_adagrad():
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0, l2=0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_grad_sum = np.zeros(4)
    for values, label in zip(rng.random((50, 4)), rng.integers(2, size=50)):
        optimizer.update(state, np.arange(4), values, label)
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squared_grad_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_grad_sum)) * gradient
    assert optimizer.weights(*state) == pytest.approx(weights)
    assert not Ftrl(l1=1000).weights(*state).any()


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b", "b b c", *EDGE_CASE_TEXTS, "x"]
    rows, features, values = HashedNgrams().of(pa.array(texts))
    for index, text in enumerate(texts):
        _, expected_features, expected_values = HashedNgrams().of(
            pa.array([text], pa.string())
        )
        assert features[rows == index].tolist() == expected_features.tolist()
        assert values[rows == index].tolist() == expected_values.tolist()


def test_predicts_labels_of_held_out_documents(spark, data_root):
    predictions = index_by_id(jobs.score_quality(spark, str(data_root / "sf0.01")))
    labels = read_sample_rows(data_root / "sf0.01", "labels")
    for quality in (0, 1):
        rows = [
            predictions[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out]) >= 0.95
        )
    for row in predictions.values():
        assert row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1


def test_sharded_training_is_independent_of_partitioning(spark):
    # Synthetic low-quality texts have symbols between all words.
    examples = [
        (generate_text(n, 30).replace(" ", " " if n % 2 else "$$ "), n % 2)
        for n in range(200)
    ]
    labelled = table(
        spark, "text string, quality int", [*examples, (None, 1), ("a", None)]
    )
    model, repartitioned_model = (
        train_quality_model(labelled.repartition(n), rows_per_shard=50) for n in (1, 5)
    )
    assert model.weights == pytest.approx(repartitioned_model.weights)
    texts = [
        generate_text(1000, 300_000),
        generate_text(1001, 50).replace(" ", "$$ "),
        *EDGE_CASE_TEXTS,
    ]
    predictions = index_by_id(
        score_quality(
            make_documents(spark, texts).withColumn("score", lit("old")), model
        )
    )
    assert (
        predictions[0].score > 0.5 > predictions[1].score
        and predictions[2].score == predictions[3].score
    )
    assert len(predictions) == len(texts) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_empty_training_set_predicts_neutral_score(spark):
    model = train_quality_model(table(spark, "text string, quality int", []))
    assert score_quality(make_documents(spark, ["word"]), model).first().score == 0.5
    assert score_quality(make_documents(spark, []), model).count() == 0


def reference_features(text: str | None) -> dict:
    tokens = re.findall(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+", (text or "").encode())
    hashes = [
        1 if a == b else xxhash.xxh3_64_intdigest(b)
        for a, b in pairwise([None, *tokens])
    ]
    multiplier = 0x9E3779B97F4A7C15
    mixed_hashes = [h * multiplier % 2**64 for h in hashes]
    bigram_hashes = [
        ((a ^ a >> 32) + b) * multiplier % 2**64
        for a, b in zip(mixed_hashes, hashes[1:])
    ]
    counts = Counter(h >> 46 for h in hashes + bigram_hashes)
    total = counts.total()
    return {bucket: math.sqrt(count / total) for bucket, count in counts.items()} | {
        "bias": 1.0
    }


def reference_weight(z: float, n: float) -> float:
    return (
        0.0
        if abs(z) <= 0.01
        else (math.copysign(0.01, z) - z) / (0.1 + math.sqrt(n) + 0.01)
    )


def reference_score(state: dict, features: dict) -> float:
    logit = sum(
        reference_weight(*state[key]) * x for key, x in features.items() if key in state
    )
    return 1 / (1 + math.exp(-logit))


def reference_training(rows: list[tuple[str, int]], rows_per_shard: int) -> dict:
    """Compute each feature's `z` and `n` accumulators using dicts and the published FTRL update."""
    distinct_rows, examples, state = set(rows), [], {}
    n_total, n_distinct = (
        Counter(label for _, label in dataset) for dataset in (rows, distinct_rows)
    )
    for text, label in distinct_rows:
        weight = n_total[label] / len(rows) / (n_distinct[label] / len(distinct_rows))
        n_repeats = max(1, round(weight))
        examples += [(text, label, n + 1, weight / n_repeats) for n in range(n_repeats)]
    n_shards = math.ceil(len(examples) / rows_per_shard)
    for epoch in range(3):
        shards, mean_state = defaultdict(list), defaultdict(lambda: np.zeros(2))
        for text, label, repeat_idx, sample_weight in examples:
            row_hash = xxhash.xxh64_intdigest(text.encode(), 42)
            for field in (label, repeat_idx, epoch):
                row_hash = xxhash.xxh64_intdigest(field.to_bytes(4, "little"), row_hash)
            row_hash -= 2**64 * (row_hash >= 2**63)
            shards[row_hash % n_shards].append((row_hash, text, label, sample_weight))
        for shard in range(n_shards):
            shard_state = dict(state)
            for _, text, label, sample_weight in sorted(shards[shard]):
                features = reference_features(text)
                error = sample_weight * (reference_score(shard_state, features) - label)
                for key, value in features.items():
                    (z, n), gradient = shard_state.get(key, (0, 0)), error * value
                    sigma = math.sqrt(n + gradient**2) - math.sqrt(n)
                    shard_state[key] = (
                        z + gradient - sigma * reference_weight(z, n),
                        n + gradient**2,
                    )
            for key, accumulators in shard_state.items():
                mean_state[key] += np.array(accumulators) / n_shards
        state = {key: accumulators.tolist() for key, accumulators in mean_state.items()}
    return state


def test_job_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 3 == 1}
    labels = [
        row
        for row in read_sample_rows(data_dir, "labels")
        if row["doc_id"] not in held_out
    ]
    state = reference_training(
        [(texts[row["doc_id"]], row["quality"]) for row in labels], 2500
    )
    scores = {
        n: reference_score(state, reference_features(text)) for n, text in texts.items()
    }
    expected = [
        (n, n in held_out, score, int(score >= 0.5)) for n, score in scores.items()
    ]
    assert_same_rows(jobs.score_quality(spark, str(data_dir)), expected)


def test_shard_averaging_with_duplicate_texts_matches_reference(spark):
    rows = [(generate_text(n, 20), 1) for n in range(60)] + [
        ("$$ buy buy buy", 0),
        ("", 0),
    ] * 25
    model = train_quality_model(
        table(spark, "text string, quality int", rows), rows_per_shard=30
    )
    state = reference_training(rows, 30)
    texts = [generate_text(99, 40), "buy buy now", *EDGE_CASE_TEXTS]
    expected = [reference_score(state, reference_features(text)) for text in texts]
    assert model.scores(pa.array(texts)).tolist() == pytest.approx(expected)


def test_learns_spam_class_from_few_heavily_duplicated_texts(spark):
    # Synthetic spam.
    spam_texts = [f"CLICK HERE {generate_text(n, 8)} !!!" for n in range(10)]
    high_quality_docs = table(
        spark,
        "text string, quality int",
        [(generate_text(n, 20), 1) for n in range(20_000)],
    )
    spam_docs = spark.range(20_000).select(
        lit(spam_texts)[(col("id") % 10).cast("int")], lit(0)
    )
    model = train_quality_model(high_quality_docs.union(spam_docs), max_rows=1000)
    assert model.scores(pa.array(spam_texts)).max() < 0.1
    assert (
        model.scores(
            pa.array([generate_text(-n, 20) for n in range(30_000, 30_050)])
        ).min()
        > 0.5
    )
