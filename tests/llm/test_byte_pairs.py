import hashlib
import random
import sys
import time
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
)
from tillcast.llm.byte_pairs import (
    WORD_PATTERN,
    ByteVocabulary,
    decoded_bytes,
    encode_documents,
)
from tillcast.llm.queries import byte_pair_round_trip, load_byte_vocabulary
from tillcast.llm.tables import read_table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_vocabulary()


def make_tiktoken_encoder(vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    options = {"pat_str": WORD_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def encode(vocabulary, texts):
    return next(vocabulary.encode([pa.array(texts, pa.string())])).to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab ", max_size=40), max_size=6),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): 300 + 2 * index for index, token in enumerate(tokens)
    }
    vocabulary = ByteVocabulary.from_ranks(ranks)
    assert encode(vocabulary, texts) == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_newly_enabled_lower_rank_merge_takes_priority():
    vocabulary = ByteVocabulary.from_ranks(BYTE_RANKS | {b"aba": 256, b"ab": 257})
    assert encode(vocabulary, ["ababab"]) == [[256, ord("b"), 257]]


def test_encoding_matches_tiktoken_across_unicode_planes(vocabulary):
    code_points = [*range(0x3000), *range(0xE000, sys.maxunicode, 37)]
    text = "".join(f"{chr(code)}'s 1{chr(code)}\n " for code in code_points)
    assert encode(vocabulary, [text]) == [make_tiktoken_encoder(vocabulary)(text)]


def test_long_words_encode_in_near_linear_time(vocabulary):
    letters = "".join(random.Random(1).choices("etaoinshr", k=1_000_000))
    texts = [
        "a" * 1_000_001,
        "ab" * 500_000,
        "=" * 1_000_000,
        " " * 1_000_000 + "x",
        letters,
    ]
    start_time = time.process_time()
    ids = pa.array(encode(vocabulary, texts))
    assert time.process_time() - start_time < 30
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]
    suffixes = [text[-5001:] for text in texts]
    assert encode(vocabulary, suffixes) == list(
        map(make_tiktoken_encoder(vocabulary), suffixes)
    )


@pytest.mark.parametrize("share_bytes", [50, 8 << 20])
def test_all_rows_round_trip_without_truncation(spark, vocabulary, share_bytes):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(1, 200_000), "we're 2,000  o'clock's \n\n\tend  "]
        )
    ]
    rows += [(None, "no id"), (3, "one"), (3, "other")]
    encoded_df = encode_documents(
        documents(spark, rows, "ids"), vocabulary, share_bytes
    )
    actual = encoded_df.withColumn(
        "again", decoded_bytes(spark, "ids", vocabulary)
    ).collect()
    reference_encode = make_tiktoken_encoder(vocabulary)
    assert Counter(
        (doc_id, *ids, bytes(decoded)) for doc_id, ids, decoded in actual
    ) == Counter(
        (doc_id, *reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_decoding_distinguishes_invalid_ids_from_empty_input(spark, vocabulary):
    (emoji_ids,) = encode(vocabulary, ["😀"])
    id_lists = [
        emoji_ids,
        emoji_ids[:1],
        [],
        None,
        [0, None],
        [-1],
        [len(vocabulary.tokens)],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids ARRAY<BIGINT>"
    ).coalesce(1)
    actual = [
        value
        for (value,) in df.select(decoded_bytes(spark, "ids", vocabulary)).collect()
    ]
    assert actual == ["😀".encode(), "😀".encode()[:3], b"", None, None, None, None]
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize(
    "arguments",
    [
        ({b"a": 0},),
        (BYTE_RANKS | {b"ab": 7},),
        (BYTE_RANKS | {b"ab": 1 << 40},),
        (BYTE_RANKS, "(a)|."),
    ],
)
def test_rejects_invalid_vocabularies(arguments):
    with pytest.raises(ValueError):
        ByteVocabulary.from_ranks(*arguments)


def test_report_hashes_token_ids_and_decoded_bytes(spark, sample_dir, vocabulary):
    report_df = byte_pair_round_trip(spark, sample_dir)
    reference_encode = make_tiktoken_encoder(vocabulary)
    rows_by_id = collect_by_id(report_df)
    for doc in read_table(spark, sample_dir, "documents").collect():
        ids = reference_encode(doc.text)
        texts = " ".join(map(str, ids)), doc.text
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert rows_by_id.pop(doc.doc_id)[1:] == (len(ids), *digests)
    assert not rows_by_id and "Exchange" not in get_executed_plan(report_df)
