import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan, prose
from tests.llm.test_byte_pairs import make_tiktoken_encoder
from tests.llm.test_fill_in_middle import LINE_INFILLING, reference_example
from tests.support import frame
from tillcast.llm.fill_in_middle import InfillingSettings, fill_in_middle
from tillcast.llm.infilling_ids import encode_examples, restore_bytes
from tillcast.llm.queries import load_byte_vocabulary, infilling_token_ids
from tillcast.llm.tables import read_table

PREFIX, MIDDLE, SUFFIX = 50257, 50258, 50259


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_vocabulary()


def with_restored_text(df, vocabulary):
    restored = restore_bytes(df.sparkSession, F.col("ids"), F.col("form"), vocabulary)
    return df.withColumn("again", restored.cast("string"))


@pytest.mark.parametrize(
    "infilling, share_bytes", [(InfillingSettings(), 4 << 20), (LINE_INFILLING, 500)]
)
def test_segments_are_encoded_separately_and_round_trip(
    spark, vocabulary, infilling, share_bytes
):
    encode = make_tiktoken_encoder(vocabulary)

    def build_expected_row(doc_id, text):
        _, _, form, n_prefix, n_middle, _, text = reference_example(
            doc_id, text, infilling
        )
        if form == "plain":
            return doc_id, form, tuple(encode(text)), None, text
        prefix = (PREFIX, *encode(text[:n_prefix]))
        suffix = (SUFFIX, *encode(text[n_prefix + n_middle :]))
        prompt = (
            (*prefix, *suffix, MIDDLE) if form == "psm" else (*suffix, *prefix, MIDDLE)
        )
        return (
            doc_id,
            form,
            (*prompt, *encode(text[n_prefix:][:n_middle])),
            len(prompt),
            text,
        )

    rng = random.Random(1)
    # These texts often have punctuation at a split point, where it could merge with a sentinel.
    texts = [
        "".join(rng.choices([*"<>.\n😀 ", "word"], k=rng.randrange(9)))
        for _ in range(200)
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *texts, "a <M> b <|mid|>", prose(1, 50_000)])]
    rows += [(None, "no id"), (5, "twice over"), (5, "twice over")]
    examples = fill_in_middle(documents(spark, rows), infilling).withColumn(
        "prefix", F.lit(1)
    )
    encoded_df = encode_examples(
        examples, vocabulary, infilling, share_bytes=share_bytes
    )
    actual = with_restored_text(encoded_df, vocabulary).collect()
    assert Counter((*row[:2], tuple(row.ids), *row[3:]) for row in actual) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_malformed_examples_are_encoded_as_plain_text(spark, vocabulary):
    rows = [(1, "psm", None), (2, None, "a"), (3, "other", "a"), (4, "spm", "")]
    examples = frame(spark, "doc_id INT, form STRING, output STRING", rows)
    actual = encode_examples(examples, vocabulary).drop("form").collect()
    assert sorted(actual) == [
        (1, [], None),
        (2, [64], None),
        (3, [64], None),
        (4, [], None),
    ]
    assert encode_examples(examples.where("false"), vocabulary).collect() == []


def test_restore_returns_null_for_invalid_sentinel_sequences(spark, vocabulary):
    valid = [PREFIX, 64, SUFFIX, 66, MIDDLE, 65]
    invalid = [
        None,
        [],
        valid[1:],
        valid[:4],
        [64, *valid],
        [*valid, MIDDLE],
        [PREFIX, MIDDLE, SUFFIX],
    ]
    rows = [
        ("psm", valid),
        ("spm", valid),
        (None, valid),
        *[("psm", ids) for ids in invalid],
    ]
    df = spark.createDataFrame(rows, "form STRING, ids ARRAY<INT>").coalesce(1)
    assert [row.again for row in with_restored_text(df, vocabulary).collect()] == [
        "abc"
    ] + [None] * 9


@pytest.mark.parametrize(
    "ids", [(7, MIDDLE, SUFFIX), (-1, MIDDLE, SUFFIX), (PREFIX,) * 3]
)
def test_sentinel_ids_must_be_unused_non_negative_and_distinct(spark, vocabulary, ids):
    with pytest.raises(ValueError, match="sentinel ids"):
        encode_examples(
            fill_in_middle(documents(spark, [])), vocabulary, sentinel_ids=ids
        )


def test_job_preserves_all_documents_without_shuffle(spark, sample_dir, vocabulary):
    examples = infilling_token_ids(spark, sample_dir, seed=2)
    expected_df = read_table(spark, sample_dir, "documents").fillna("")[
        "doc_id", "text"
    ]
    actual_df = with_restored_text(examples, vocabulary)["doc_id", "again"]
    assert dict(actual_df.collect()) == dict(expected_df.collect())
    assert "Exchange" not in get_executed_plan(examples)
