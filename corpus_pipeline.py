"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last return a subset of their input rows with every column preserved, regardless
of column names. Every stage processes the full text, splitting very long texts into bounded
chunks, and returns an empty result for empty input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from racklens.llm import bpe, decontamination, language, quality, simhash
from racklens.llm.stages import resume_stages, run_stages
from racklens.llm.tables import LANGUAGE_PIECES, TOKENIZER, with_quality_labels
from racklens.llm.tasks import with_safe_column_names
from racklens.llm.vocabularies import read_pieces, vocabulary_file
from racklens.sources.inputs import read_as_stored

MIN_QUALITY = 0.5
MIN_LANGUAGE_PROBABILITY = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents.

    Null text is treated as empty and scored by the classifier's bias alone. The threshold is
    inclusive, so all documents are kept when there are no labels. Duplicate rows are kept or
    dropped together and never displace a label from the training sample.
    """
    model = quality.train_quality_model(with_quality_labels(docs, data_dir))
    return _apply_model_filter(
        docs, quality.score_quality, model, col("score") >= MIN_QUALITY
    )


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are confidently identified as one of the corpus languages.

    Languages are learned from the `lang` column. If it is entirely null, all documents are kept.
    Otherwise, text that is null, empty or has no letters is dropped. A text tied between two
    languages has a probability of at most 0.5 and passes only at exactly 0.5. Duplicate rows are
    kept or dropped together, and a language is learned even from duplicates of just a few texts.
    """
    model = language.train_language_model(
        docs, read_pieces(vocabulary_file(LANGUAGE_PIECES))
    )
    if not model.languages:
        return docs
    is_confident = col("score") >= MIN_LANGUAGE_PROBABILITY
    return _apply_model_filter(docs, language.identify_languages, model, is_confident)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null, empty and blank texts all have fingerprint zero, so only one of them is kept. Duplicate
    rows collapse to one, and ties on id are broken by the smallest text.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    The threshold is inclusive. Null and empty texts have no overlap and are kept. Duplicate rows
    are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_as_stored(spark, data_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """BPE-encode each document and return its `doc_id`, `n_tokens` and `token_ids`.

    Null or empty text produces no tokens, and duplicate rows are each encoded. When a pair occurs
    more than once in a word, the leftmost occurrence is merged first.
    """
    encoding = bpe.BytePairEncoding.from_file(vocabulary_file(TOKENIZER))
    encoded = bpe.encode(docs.select("doc_id", "text"), encoding)
    return encoded.select(
        "doc_id", size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run all stages, writing each stage's output to Parquet and reading it back.

    If `folder` is given, outputs and row counts are checkpointed there, and an interrupted run
    resumes after its last completed stage.
    """
    if folder:
        return resume_stages(spark, STAGES, sf_dir, folder)
    return run_stages(spark, STAGES, sf_dir)


def _apply_model_filter(
    docs: DataFrame, score_fn: Callable[..., DataFrame], model, condition: Column
) -> DataFrame:
    """Score with `score_fn` and filter on `condition`, returning the input columns unchanged."""
    renamed, text_col = with_safe_column_names(docs, "text")
    return (
        score_fn(renamed, model, text_col)
        .filter(condition)
        .select(*renamed.columns)
        .toDF(*docs.columns)
    )
