"""The corpus tables. Each is a Parquet file or directory at `<data_dir>/<name>.parquet`.

documents       doc_id, text, lang, source, n_chars
labels          doc_id, quality, toxic; covers a subset of the documents
benchmark       item_id, text
embeddings      vec_id, embedding
pages           page_id, url, html
conversations   conv_id, turn, role, text
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from racklens.operators.bounded import broadcast_if_small
from racklens.operators.rows import repartition_if_small
from racklens.sources.inputs import read_as_stored

# Public vocabulary files: a multilingual vocabulary, and the one used for tokenization.
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use every core. Large tables are not shuffled."""
    return repartition_if_small(
        read_as_stored(spark, data_dir, "documents"), by="doc_id"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def with_quality_labels(docs: DataFrame, data_dir: str) -> DataFrame:
    """Inner join documents with their labels, returning `doc_id`, `text` and `quality`."""
    labels = read_as_stored(docs.sparkSession, data_dir, "labels").select(
        "doc_id", "quality"
    )
    return docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")
