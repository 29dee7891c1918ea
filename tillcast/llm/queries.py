"""Queries that run each operator on its full input table with production settings."""

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.byte_pairs import ByteVocabulary, decoded_bytes, encode_documents
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.extraction import extract_main_text, fit_block_model
from tillcast.llm.fill_in_middle import InfillingSettings, fill_in_middle, restore_text
from tillcast.llm.infilling_ids import encode_examples
from tillcast.llm.language_model import score_documents, train_language_model
from tillcast.llm.minhash import SimilaritySettings
from tillcast.llm.near_duplicates import find_near_duplicates
from tillcast.llm.packing import pack_documents
from tillcast.llm.quality import score_quality
from tillcast.llm.secret_scan import FINDING_KINDS, SECRET_PATTERNS, find_secrets
from tillcast.llm.sharding import ShardTable, write_shards
from tillcast.llm.tables import read_table
from tillcast.llm.token_store import write_token_store
from tillcast.llm.tokenizing import Vocabulary, ids_crc32
from tillcast.llm.tool_calls import link_tool_calls
from tillcast.llm.vector_codes import Codebooks, compress_vectors, encode_vectors
from tillcast.operators.skew import lookup
from tillcast.sources import folders

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2
HIGH_SIMILARITY = SimilaritySettings(shingle_words=3, min_percent=85, n_bands=32)


def _tokenizer_path(tokenizer_dir: str | None, file_name: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(directory, file_name)


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the subword vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(_tokenizer_path(tokenizer_dir, TOKENIZER_FILE), END_ID)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> ByteVocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteVocabulary.from_file(_tokenizer_path(tokenizer_dir, RANK_FILE))


def _resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or folders.join(folders.create_scratch_folder(spark), "output")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by a weighted vote of the quality rules."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "p_good"),
        F.array_join("objections", ",").alias("objections"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted_df = extract_main_text(pages, fit_block_model(pages))
    return extracted_df.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def formatted_conversations(
    spark: SparkSession, data_dir: str, tools_file: str | None = None
) -> DataFrame:
    """Link, order and serialize conversations, validating tool calls against a schema file."""
    tools = json.loads(folders.read_text(spark, tools_file)) if tools_file else {}
    return link_tool_calls(read_table(spark, data_dir, "conversations"), tools)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of the regex matches.

    Regex findings cover the full match, so an ``assign`` finding starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        rank = F.array_position(F.lit(list(FINDING_KINDS)), span.kind)
        label = F.concat_ws(":", span.kind, span.match_start, span.end)
        return F.struct(span.match_start, rank, span.end, label.alias("label"))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity over three-word shingles."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), HIGH_SIMILARITY
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure benchmark contamination per document, with a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the segments."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, load_production_vocabulary(tokenizer_dir)).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on about 6/7 of the documents, then score all of them."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.where(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write token ids to Parquet, then read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs,
        load_production_vocabulary(tokenizer_dir),
        _resolve_output_path(spark, output),
    )
    checksum = ids_crc32(spark, "ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 256, output: str | None = None
) -> DataFrame:
    """Write all documents to shards, then read back each document's shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    sharded_df = write_shards(
        docs, ShardTable.fill(range(n_shards)), _resolve_output_path(spark, output)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return sharded_df.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight codes and sum the quantization error by label."""
    codebooks, codes = compress_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    codes = codes.withColumn("label", F.struct("label"))
    total_error = F.when(F.count("error") == F.count("*"), F.try_sum("error"))
    label_errors = folders.materialize(
        codes.groupBy("label").agg(total_error.alias("label_error"))
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel()))
    return lookup(codes, label_errors, ["label"], ["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(serialized_codebooks), 256).alias("codebooks_sha256"),
    )


def compressed_embeddings(
    spark: SparkSession, data_dir: str, codebooks_file: str
) -> DataFrame:
    """Encode embeddings with saved codebooks, training them first if the file is missing."""
    embeddings = read_table(spark, data_dir, "embeddings")
    if folders.exists(spark, codebooks_file):
        return encode_vectors(embeddings, Codebooks.load(spark, codebooks_file))
    codebooks, codes = compress_vectors(embeddings)
    if codebooks.entries.size:
        codebooks.save(spark, codebooks_file)
    return codes


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to a fill-in-the-middle example and back, with digests of both."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def infilling_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Convert each document to a fill-in-the-middle example encoded as byte-level token ids."""
    settings = InfillingSettings(seed=seed)
    examples = fill_in_middle(read_table(spark, data_dir, "documents"), settings)
    return encode_examples(examples, load_byte_vocabulary(tokenizer_dir), settings)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, with digests of both results."""
    vocabulary = load_byte_vocabulary(tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decoded_bytes(spark, "ids", vocabulary), 256).alias("decoded_sha256"),
    )
