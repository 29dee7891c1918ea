"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input directory.
All stages but the last return documents and pass extra columns through, regardless of name.
Every stage processes long texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.packing import pack_documents
from tillcast.llm.quality import drop_low_quality
from tillcast.llm.queries import load_production_vocabulary
from tillcast.llm.secret_scan import redact_secrets
from tillcast.llm.tables import read_table
from tillcast.sources import folders


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. Duplicates are evaluated independently; null ids are allowed.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles have at least 80% similarity.

    Each group keeps one row with the smallest id. Rows with a null id or no words never match.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Null and empty texts are kept. Duplicate and null-id rows are evaluated on their own text.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for redacted rows.

    All rows are kept, including duplicates, and null texts remain null.
    """
    return redact_secrets(docs, length_column="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 4,096-token sequences, each with token ids and a checksum.

    Null or empty texts yield only the EOS token. All rows are packed in id order, nulls first.
    """
    return pack_documents(docs, load_production_vocabulary())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage's result is materialized as Parquet in a new directory under ``output`` or, by
    default, in the session's shared directory until the application ends. A stage's temporary
    tables are removed before the next stage starts. The first stage drops null and empty texts
    and the second drops duplicates. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = output or folders.new_working_folder(spark)
    for name, stage in STAGES:
        with folders.working_tables(spark):
            docs = folders.materialize(
                stage(spark, docs, sf_dir), folders.join(output, name)
            )
    return docs
