from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from racklens.llm import jobs
from racklens.llm.periodic import find_runs, summarize_runs
from racklens.llm.squares import maximal_runs
from tests.llm.plain_runs import (
    reference_runs,
    reference_summary,
    generate_repetitive_words,
    split_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support.compare import assert_same_rows, get_final_plan


def test_runs_match_brute_force_on_all_short_sequences():
    for words in [*product(range(2), repeat=11), *product(range(3), repeat=7), ()]:
        assert maximal_runs(words) == reference_runs(words, 0)


@settings(max_examples=300, deadline=None)
@given(st.integers())
def test_runs_match_brute_force_on_nested_repetitions(seed):
    words = list(map(ord, generate_repetitive_words(seed)))
    assert maximal_runs(words) == reference_runs(words, 0)


def test_fibonacci_word_has_known_run_count():
    words = [[0], [0, 1]]
    while len(words[-1]) < 20_000:
        words.append(words[-1] + words[-2])
    assert len(maximal_runs(words[-1])) == 2 * len(words[-3]) - 3


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_length):
    texts = [
        " \n\t"[seed % 3].join(generate_repetitive_words(seed)) for seed in range(400)
    ]
    # Cover words repeated across a document boundary, and two runs of equal length.
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 11,
        "a " * 11,
        "a " * 12 + "B b " * 6,
        "é\xa0x " * 12,
    ]
    result = find_runs(make_documents(spark, texts).coalesce(2), min_length=min_length)
    expected = [
        (n, *reference_summary(split_words(text), min_length))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(summarize_runs(result), expected)


def test_handles_very_long_texts_and_periods(spark):
    passage = generate_text(1, 30_000, vocabulary=10**9)
    actual = index_by_id(
        find_runs(make_documents(spark, ["ha " * 300_000, f"{passage} {passage} end"]))
    )
    assert (actual[0].runs, actual[0].collapsed) == ([(0, 300_000, 1)], "ha")
    assert (actual[1].runs, actual[1].collapsed) == (
        [(0, 60_000, 30_000)],
        f"{passage} end",
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs = table(spark, "doc_id long, text string", [(None, "no " * 12)] * 2)
    docs = docs.withColumns(
        {name: lit(1) for name in ("runs", "collapsed", "longest", "start")}
    )
    assert_same_rows(
        summarize_runs(find_runs(docs)), [(None, *reference_summary(["no"] * 12))] * 2
    )
    assert summarize_runs(find_runs(docs.limit(0))).collect() == []


def test_job_matches_brute_force(spark, data_root):
    sample_rows = read_sample_rows(data_root / "sf0.01", "documents")
    expected = [
        (doc["doc_id"], *reference_summary(split_words(doc["text"])))
        for doc in sample_rows
    ]
    assert any(row[1] for row in expected)
    assert_same_rows(
        jobs.find_periodic_runs(spark, str(data_root / "sf0.01")), expected
    )


def test_plan_has_no_shuffle(spark):
    assert "Exchange" not in get_final_plan(
        summarize_runs(find_runs(make_documents(spark, ["a b"])))
    )
