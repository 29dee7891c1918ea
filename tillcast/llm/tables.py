"""Text table schemas, and helpers for reading tables and filtering documents by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.folders import materialize
from tillcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, plus ``text_hash`` to disambiguate duplicate or null ids."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def drop_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` and ``text_hash`` match a row in ``rejected_df``.

    The join keys are materialized first so that Spark knows their size and avoids shuffling the
    texts whenever the keys are small enough to broadcast.
    """
    keys = materialize(rejected_df.select("doc_id", "text_hash"))
    same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
    return docs.join(
        keys, same_id & (F.xxhash64(docs["text"]) == keys["text_hash"]), "left_anti"
    )
