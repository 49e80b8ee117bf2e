import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import lit

from racklens.llm import jobs, packets
from racklens.llm.katz import KatzModel, good_turing_discounts, train_katz_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support.compare import assert_same_rows


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def reference_katz(texts: list, order: int):
    """Fit a pure-Python Katz backoff model and return a function for a text's log probability."""

    def extract_ngrams(text):
        padded = ["start"] * (order - 1) + tokenize(text)
        return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]

    next_word_counts = defaultdict(Counter)
    count_of_counts = defaultdict(Counter)
    for ngram in (ngram for text in texts for ngram in extract_ngrams(text)):
        for start in range(order):
            next_word_counts[ngram[start:-1]][ngram[-1]] += 1
    for context, counts in next_word_counts.items():
        count_of_counts[len(context)].update(counts.values())
    discounts_by_length = {
        n: dict(enumerate(good_turing_discounts(count_of_counts[n], 5), 1))
        for n in count_of_counts
    }

    @cache
    def get_discounted_probs(context):
        discounts, total = (
            discounts_by_length[len(context)],
            next_word_counts[context].total(),
        )
        discounted_counts = {
            word: count * discounts.get(count, 1)
            for word, count in next_word_counts[context].items()
        }
        total += sum(discounted_counts.values()) == total
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def get_backoff_weight(context):
        lower_order_mass = (
            sum(get_prob(context[1:], word) for word in get_discounted_probs(context))
            if context
            else 0
        )
        return (1 - sum(get_discounted_probs(context).values())) / (
            1 - lower_order_mass
        )

    def get_prob(context, word):
        if context not in next_word_counts:
            return get_prob(context[1:], word)
        if word in get_discounted_probs(context):
            return get_discounted_probs(context)[word]
        return get_backoff_weight(context) * (
            get_prob(context[1:], word) if context else 1
        )

    return lambda text: sum(
        math.log10(get_prob(ngram[:-1], ngram[-1])) for ngram in extract_ngrams(text)
    )


def test_discounted_mass_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35, 40: 2}
    discounts = good_turing_discounts(count_of_counts, 5)
    assert discounts[0] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    discounted_mass = sum(
        count * count_of_counts[count] * (1 - d) for count, d in enumerate(discounts, 1)
    )
    assert discounted_mass == pytest.approx(count_of_counts[1])
    assert len(good_turing_discounts({**count_of_counts, 5: 500}, 5)) == 3
    assert good_turing_discounts({2: 10}, 5) == good_turing_discounts({}, 5) == []


def test_job_matches_reference_model(spark, data_root):
    docs = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    }
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in docs.items() if doc_id not in held_out_ids]
    counts = Counter(t for text in train_texts for t in tokenize(text))
    score = reference_katz(train_texts, 2)
    rows_by_id = index_by_id(jobs.score_likelihood(spark, str(data_root / "sf0.001")))
    n_train_tokens = counts.total()
    assert rows_by_id.keys() == docs.keys()
    for doc_id, text in docs.items():
        token_counts = [counts[token] for token in tokenize(text)]
        baseline_score = sum(
            math.log10((count + 1) / (n_train_tokens + len(counts) + 1))
            for count in token_counts
        )
        assert rows_by_id[doc_id][:5] == (
            doc_id,
            doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            n_train_tokens,
        )
        assert rows_by_id[doc_id][5:] == pytest.approx(
            (baseline_score, score(text)), rel=1e-9
        )


@pytest.mark.parametrize("order, head_rows", [(1, 0), (3, 50)])
def test_scores_match_reference_across_ngram_orders_and_edge_cases(
    spark, tmp_path, order, head_rows
):
    train_texts = [generate_text(seed, 200) for seed in range(60)] + [
        "a b " * 50,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *train_texts,
        *(generate_text(seed, 200) for seed in range(60, 80)),
        "a a",
        generate_text(0, 100_000),
    ]
    model_dir = str(tmp_path / "model")
    train_katz_model(
        make_documents(spark, train_texts),
        order=order,
        folder=model_dir,
        head_rows=head_rows,
    )
    docs_df = make_documents(spark, texts).withColumns({"doc": lit(1), "score": lit(1)})
    rows_by_id = index_by_id(KatzModel(spark, model_dir).score(docs_df))
    score = reference_katz(train_texts, order)
    expected = pytest.approx(list(map(score, texts)), rel=1e-9)
    assert [rows_by_id[doc_id].score for doc_id in range(len(texts))] == expected


def test_conditional_probabilities_sum_to_one(spark):
    texts = [generate_text(seed, 300) for seed in range(9)] + ["a b"] * 9
    model = train_katz_model(make_documents(spark, texts))
    unigrams = {row.w0: 10**row.log_prob for row in model.ngrams(1).collect()}
    unigrams["unknown"] = 10**model.log_unknown
    bigrams = {(row.w1, row.w0): 10**row.log_prob for row in model.ngrams(2).collect()}
    assert sum(unigrams.values()) == pytest.approx(1, abs=1e-12)
    for context in model.contexts(2).collect():
        prev_word, weight = context.w1, 10**context.log_backoff
        total = sum(
            bigrams.get((prev_word, word), weight * p) for word, p in unigrams.items()
        )
        assert weight > 0 and total == pytest.approx(1, abs=1e-12)


def test_handles_empty_tables(spark):
    model = train_katz_model(make_documents(spark, []))
    assert model.score(make_documents(spark, ["a b"])).collect() == [(0, 3, 0.0)]
    assert model.score(make_documents(spark, []), baseline=True).count() == 0


def test_rows_with_duplicate_or_null_ids_are_scored_independently_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(packets, "SHARD_ROWS", 100)
    monkeypatch.setattr(packets, "MAX_PARTITIONS", 8)
    train_texts = [generate_text(seed, 200) for seed in range(20)]
    assert packets.Exchange.holding(spark, 4000) == packets.Exchange(
        n_partitions=8, n_shards=5
    )
    rows = [
        (None, "w1 w2"),
        (None, "w3"),
        (1, "w1 w1"),
        (1, "w1 w1"),
        (1, None),
        (2, train_texts[0]),
    ]
    model = train_katz_model(make_documents(spark, train_texts), head_rows=9)
    score = reference_katz(train_texts, 2)
    vocabulary = {token for text in train_texts for token in tokenize(text)}
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            score(text),
            sum(token in vocabulary for token in tokenize(text)),
        )
        for doc_id, text in [*rows, (3, generate_text(77, 300))]
    ]
    docs_df = table(
        spark, "doc_id long, text string", [*rows, (3, generate_text(77, 300))]
    )
    assert_same_rows(model.score(docs_df, baseline=True).drop("base_score"), expected)


def test_partition_count_is_capped_for_large_inputs(spark):
    assert (
        packets.Exchange.holding(spark, 23 * 10**12).n_partitions
        == packets.MAX_PARTITIONS
    )
