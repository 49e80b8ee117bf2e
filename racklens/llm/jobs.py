"""Jobs that run each corpus operator on its full table with production settings.

When an operator's output is as large as the corpus, the job reports counts and digests instead.
"""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, get, lit, lower, lpad, sha2, size

from racklens.llm import (
    bpe,
    chat,
    decontamination,
    katz,
    language,
    licenses,
    periodic,
    personal_data,
    quality,
    simhash,
    warc,
)
from racklens.llm.centroids import cluster_vectors
from racklens.llm.embeddings import find_near_duplicate_vectors, measure_recall
from racklens.llm.tables import (
    LANGUAGE_PIECES,
    TOKENIZER,
    in_fold,
    read_documents,
    with_quality_labels,
)
from racklens.llm.vocabularies import read_pieces, vocabulary_file
from racklens.scratch import materialize, temporary_folder
from racklens.session import small_batches
from racklens.sources.inputs import read_as_stored

log = logging.getLogger(__name__)

MIN_RECALL = 0.9


def identify_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    The model is saved to `folder` if one is given.
    """
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    pieces = read_pieces(vocabulary_file(LANGUAGE_PIECES, tokenizer_dir))
    model = language.train_language_model(docs.filter("NOT held_out"), pieces)
    if folder:
        language.save_model(spark, model, folder)
    texts = docs.select("doc_id", "held_out", "text")
    return language.identify_languages(texts, model).drop("text")


def deduplicate_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count by cosine similarity, component and `kept` flag.

    `recall` is the fraction of true links found, measured by brute-force search for sampled rows.
    """
    vectors = read_as_stored(spark, data_dir, "embeddings")
    results = materialize(find_near_duplicate_vectors(vectors, threshold=threshold))
    recall = measure_recall(vectors, results, threshold=threshold)
    log.log(
        logging.INFO if recall >= MIN_RECALL else logging.WARNING,
        "the recall is %.3f",
        recall,
    )
    return results.withColumn("recall", lit(recall))


def cluster_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    dimension: int = 64,
    n_clusters: int = 8,
    n_rounds: int = 10,
) -> DataFrame:
    """Return each vector's k-means cluster, squared distance, inertias and centroid digest."""
    vectors = read_as_stored(spark, data_dir, "embeddings")
    clustering = cluster_vectors(vectors, dimension, n_clusters, n_rounds)
    serialized = (
        ",".join(map(str, centroid)) for centroid in clustering.centroids.tolist()
    )
    digests = lit([hashlib.sha256(text.encode()).hexdigest() for text in serialized])
    digest = get(digests.cast("array<string>"), "cluster")
    return clustering.with_inertia().withColumn("centroid_sha256", digest)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    benchmark = read_as_stored(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Write the pages to deduplicated WARC archives and return the records read back.

    Archives are read in splits of `split_bytes`, by default a few splits per core. Without a
    `folder`, they go to a temporary folder that lasts for the lifetime of the application.
    """
    folder = folder or temporary_folder(spark)
    warc.write_warc(read_as_stored(spark, data_dir, "pages"), folder)
    return warc.resolve_revisits(warc.read_warc(spark, folder, split_bytes))


def scan_licenses(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return the licences each document declares, and the most restrictive one.

    If `folder` is given, the model is loaded from it, or trained and saved there if missing.
    """
    if folder and licenses.has_model(spark, folder):
        model = licenses.load_model(spark, folder)
    else:
        model = licenses.train_license_model(spark)
        if folder:
            licenses.save_model(spark, model, folder)
    return licenses.scan_licenses(read_documents(spark, data_dir), model)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: addresses, cards, phone numbers and context-based matches."""
    detections = personal_data.find_personal_data(read_documents(spark, data_dir))
    return personal_data.summarize_spans(detections.rows)


def find_periodic_runs(
    spark: SparkSession, data_dir: str, *, min_length: int = 12
) -> DataFrame:
    """Report each document's periodic run count, longest run, and digests of runs and remainder."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return periodic.summarize_runs(periodic.find_runs(docs, min_length=min_length))


def tokenize(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of both outputs."""
    encoding = bpe.BytePairEncoding.from_file(vocabulary_file(TOKENIZER, tokenizer_dir))
    encoded = bpe.encode(
        read_documents(spark, data_dir).select("doc_id", "text"), encoding
    )
    report = bpe.decode(encoded.drop("text"), encoding).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    # Limit memory use: a task buffers batches for two Python workers, one of them with token ids.
    with small_batches(spark):
        return materialize(report)


def score_quality(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training.

    The model is saved to `folder` if one is given.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "text"
    )
    model = quality.train_quality_model(
        with_quality_labels(docs.filter("NOT held_out"), data_dir)
    )
    if folder:
        quality.save_model(spark, model, folder)
    scored = quality.score_quality(docs, model).drop("text")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with a loss mask over assistant turns."""
    return chat.format_conversations(read_as_stored(spark, data_dir, "conversations"))


def audit_chats(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format each conversation, splitting long ones into parts, and report a round-trip audit."""
    turns = read_as_stored(spark, data_dir, "conversations")
    turns = turns.select("conv_id", "turn", "role", "text")
    if extra_turns is not None:
        turns = turns.unionByName(extra_turns)
    return chat.audit_parts(chat.format_in_parts(turns))


def find_near_duplicates(
    spark: SparkSession, data_dir: str, *, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    results = simhash.find_near_duplicates(
        read_documents(spark, data_dir), max_distance=max_distance
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return results.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def score_likelihood(
    spark: SparkSession, data_dir: str, *, order: int = 2, folder: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a Katz backoff model.

    A seventh of the documents is held out from training. The model uses n-grams of up to `order`
    words and is saved to `folder` if one is given.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = katz.train_katz_model(docs.filter(~held_out), order=order, folder=folder)
    return model.score(docs, baseline=True).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _digest(values: Column) -> Column:
    return sha2(concat_ws(",", values.cast("array<string>")), 256)
