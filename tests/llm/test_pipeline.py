from pyspark.sql.functions import col, lit

import corpus_pipeline
from racklens.llm import jobs
from racklens.scratch import materialize
from racklens.sources.inputs import read_as_stored
from tests.llm.support import index_by_id, read_sample_rows, table
from tests.support.compare import assert_same_rows

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "quality",
    "fingerprint",
    "contaminated",
    "token_ids",
)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs_by_id = {row["doc_id"]: row for row in read_sample_rows(data_dir, "documents")}
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    high_quality_doc = next(
        docs_by_id[n] for n in labels if labels[n] and docs_by_id[n]["n_chars"] > 2000
    )
    benchmark_text = max(
        (row["text"] for row in read_sample_rows(data_dir, "benchmark")), key=len
    )
    # Synthetic documents: nulls, no letters, duplicates of a high-quality text, and a benchmark item.
    texts = [
        (9001, None),
        (9002, "12 34 56"),
        *[(9003, high_quality_doc["text"])] * 2,
        (9004, benchmark_text),
    ]
    synthetic_docs = table(
        spark, COLUMNS, [(n, text, None, None, None) for n, text in texts]
    )
    docs = read_as_stored(spark, str(data_dir), "documents").union(synthetic_docs)
    docs = docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})

    dropped_ids, before = {}, index_by_id(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(data_dir)))
        after = index_by_id(docs)
        assert all(row.asDict() == before[n].asDict() for n, row in after.items())
        dropped_ids[name], before = before.keys() - after.keys(), after
    low_quality_ids = {n for n in labels if not labels[n]}
    assert len(
        low_quality_ids ^ (dropped_ids["quality_classifier"] & labels.keys())
    ) <= 0.01 * len(labels)
    assert {9001, 9002} <= dropped_ids["quality_classifier"] | dropped_ids[
        "language_id"
    ]
    assert len(dropped_ids["language_id"] & docs_by_id.keys()) <= 2
    assert (
        9003 in dropped_ids["simhash_near_dedup"]
        and 9004 in dropped_ids["decontamination"]
    )
    assert len({row.text for row in before.values()}) == len(before)
    contaminated_ids = index_by_id(
        jobs.find_contamination(spark, str(data_dir)).filter("contaminated")
    ).keys()
    assert (
        dropped_ids["decontamination"] - {9004} <= contaminated_ids
        and not contaminated_ids & before.keys()
    )

    encoded = index_by_id(corpus_pipeline.STAGES[-1][1](spark, docs, str(data_dir)))
    assert encoded.keys() == before.keys()
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded.values())


def test_end_to_end_run_retains_most_documents(spark, data_root):
    result = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert result.columns == ["doc_id", "n_tokens", "token_ids"]
    assert (
        0.6
        < result.count() / len(read_sample_rows(data_root / "sf0.001", "documents"))
        < 0.95
    )


def test_each_stage_handles_empty_input(spark, data_root):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, table(spark, COLUMNS, []), str(data_root / "sf0.001")).count()
            == 0
        )


def test_each_stage_handles_null_empty_long_tied_and_duplicate_rows(spark, data_root):
    data_dir = data_root / "sf0.001"
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows(data_dir, "labels") if row["quality"]
    }
    uncontaminated = index_by_id(
        jobs.find_contamination(spark, str(data_dir)).filter(
            "n_hit = 0 AND n_words > 200"
        )
    )
    sample_rows = read_sample_rows(data_dir, "documents")
    eligible_ids = high_quality_ids & uncontaminated.keys()
    first, second, *_ = dict.fromkeys(
        row["text"] for row in sample_rows if row["doc_id"] in eligible_ids
    )
    long_text = "\n".join([second] * (2_000_000 // len(second)))
    texts = [
        (-6, None),
        (-5, ""),
        (-4, long_text),
        (-3, first),
        (-3, first),
        (-2, first),
    ]
    synthetic_docs = table(
        spark, COLUMNS, [(n, text, None, None, None) for n, text in texts]
    )
    docs = read_as_stored(spark, str(data_dir), "documents").union(synthetic_docs)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, str(data_dir)).filter("doc_id < 0")
        results[name] = rows.drop("text", "token_ids").collect()
    retained_ids = {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert retained_ids["quality_classifier"] in (
        [-4, -3, -3, -2],
        [-6, -5, -4, -3, -3, -2],
    )
    assert retained_ids["language_id"] == [-4, -3, -3, -2]
    assert retained_ids["simhash_near_dedup"] == [-6, -4, -3]
    assert (
        retained_ids["decontamination"]
        == retained_ids["bpe_encoding"]
        == [-6, -5, -4, -3, -3, -2]
    )
    n_tokens = dict(results["bpe_encoding"])
    assert (
        n_tokens[-6] == n_tokens[-5] == 0 < n_tokens[-3] == n_tokens[-2] < n_tokens[-4]
    )


def test_language_filter_retains_language_with_few_distinct_texts(spark, data_root):
    # Synthetic sentences in a language absent from the sample documents.
    time_words = ["сегодня", "завтра", "утром", "вечером", "ночью"]
    texts = lit([f"Мы {word} пойдём вместе гулять по городу." for word in time_words])
    text = texts[(col("id") % 5).cast("int")]
    duplicates = spark.range(10**6, 10**6 + 100_000).select("id", text, lit("ru"))
    docs = read_as_stored(spark, str(data_root / "sf0.001"), "documents")
    docs = docs.select("doc_id", "text", "lang").union(duplicates)
    filtered_docs = corpus_pipeline.filter_language(
        spark, docs, str(data_root / "sf0.001")
    )
    assert_same_rows(
        filtered_docs.groupBy("lang").count(), docs.groupBy("lang").count()
    )
