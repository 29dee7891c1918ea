import os
import zlib
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan, prose
from tillcast.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tillcast.llm.queries import packed_sequences, stored_token_ids
from tillcast.llm.tables import read_table
from tillcast.llm.token_store import StorageLayout, write_token_store
from tillcast.llm.tokenizing import Encoder, Vocabulary, encoder_for, ids_crc32

FRAGMENTS = [*" \t\n  .!'sA1Σİ́😀", "<|endoftext|>", "<|ENDOFTEXT|>", "the", "'ll"]


def reference_crc(ids):
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(deadline=None)
def test_per_word_encoding_matches_tokenizer(vocabulary, plain_ids, texts):
    encoder = encoder_for(vocabulary)
    encoded = encoder.encode(pa.array(texts))
    assert encoder.by_word
    assert [
        encoded.ids[start:end].tolist() for start, end in pairwise(encoded.offsets)
    ] == [plain_ids(text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    encoder = Encoder(Vocabulary.from_file(path, 50256))
    encoded = encoder.encode(pa.array(["One two. Three", None]))
    assert not encoder.by_word
    assert encoded.ids.tolist() == [
        *encoder.tokenizer.encode("One two. Three").ids,
        50256,
        50256,
    ]
    assert encoded.sentence_ends.tolist() == [3, 5, 6]


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_split_cost_matches_brute_force(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *[penalty for _, penalty in steps]]))

    def cost(splits):
        return sum(
            8 - (b - a) + penalties[b] if b - a <= 8 else 1e9
            for a, b in pairwise(splits)
        )

    interior = positions[1:-1]
    candidates = [
        [0, *subset, positions[-1]]
        for n in range(9)
        for subset in combinations(interior, n)
    ]
    assert cost(find_optimal_splits(positions, list(penalties.values()), 8)) == min(
        map(cost, candidates)
    )


@pytest.fixture(scope="module")
def rows():
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 3000,
        prose(0, 40_000),
        *[prose(n, 7 * n) for n in range(60)],
    ]
    sparse_id_rows = [(i**7, text) for i, text in enumerate(texts)]
    return [(None, "no id"), (-4, "twice"), (-4, "twice"), *sparse_id_rows]


def test_packing_preserves_token_stream(spark, vocabulary, plain_ids, rows):
    docs = documents(spark, rows, "ids", "serial", "start")
    packing = PackingSettings(length=512, block_sequences=40)
    packed_df = pack_documents(docs, vocabulary, packing)
    segments = packed_df.orderBy("sequence_id", "offset").collect()

    stream = [token for _, text in rows for token in plain_ids(text)]
    assert [token for segment in segments for token in segment.ids] == stream
    ids_by_doc = {doc_id: plain_ids(text) for doc_id, text in rows}
    for segment in segments:
        assert (
            segment.ids
            == ids_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ]
        )
        assert (segment.doc_tokens, segment.ids_crc32) == (
            len(ids_by_doc[segment.doc_id]),
            reference_crc(segment.ids),
        )
    for index, (sequence_id, group) in enumerate(
        groupby(segments, lambda s: s.sequence_id)
    ):
        offsets, lengths = zip(*[(s.offset, s.length) for s in group])
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert sequence_id == index and sum(lengths) <= 512
    assert len(stream) / (512 * (index + 1)) > 0.93

    period_id = plain_ids(".")[0]
    boundary_ids = [s.ids[-1] for s in segments if s.start + s.length < s.doc_tokens]
    assert boundary_ids.count(period_id) > 0.9 * len(boundary_ids)
    repacked_df = pack_documents(docs.repartition(5), vocabulary, packing)
    assert repacked_df.orderBy("sequence_id", "offset").collect() == segments


def test_packing_prefers_small_padding_to_splitting_a_document(
    spark, vocabulary, plain_ids
):
    docs = documents(spark, ["a b. c d. e f."] * 6)
    packed_df = pack_documents(docs, vocabulary, PackingSettings(length=23))
    segments = packed_df.orderBy("doc_id").collect()
    assert [(s.sequence_id, s.length) for s in segments] == [
        (n // 2, 10) for n in range(6)
    ]
    padded_ids = plain_ids("a b. c d. e f.") * 2 + [0, 0, 0]
    sequences = assemble_sequences(packed_df, 23, pad_id=0).collect()
    assert sorted(map(tuple, sequences)) == [
        (n, 20, [0, 10], padded_ids) for n in range(3)
    ]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_round_trips_documents_and_ranges(
    spark, vocabulary, plain_ids, rows, tmp_path, encoding, stored_as
):
    layout = StorageLayout(encoding, row_group_bytes=8192, page_bytes=1024, page_rows=4)
    docs = documents(spark, rows, "shard", "ids")
    store = write_token_store(docs, vocabulary, str(tmp_path), layout)

    ids_by_doc = [plain_ids(text) for _, text in rows]
    starts = [0, *accumulate(map(len, ids_by_doc))]
    stored_df = (
        store.documents().withColumn("crc", ids_crc32(spark, "ids")).orderBy("start")
    )
    assert list(map(tuple, stored_df.collect())) == [
        (doc_id, start, len(ids), ids, reference_crc(ids))
        for (doc_id, _), start, ids in zip(rows, starts, ids_by_doc)
    ]
    stream = [token for ids in ids_by_doc for token in ids]
    ranges = [
        (0, 1),
        (2, 5000),
        (starts[30], starts[60]),
        (starts[-1] - 3, 10**9),
        (4, 4),
    ]
    for range_start, range_end in ranges:
        segments = store.token_range(range_start, range_end).orderBy("start").collect()
        assert [token for segment in segments for token in segment.ids] == stream[
            range_start:range_end
        ]

    footers = [
        pq.read_metadata(path)
        for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers)
    assert all(stored_as in group.column(4).encodings for group in row_groups)
    assert all(
        g.column(0).has_column_index and g.column(4).has_offset_index
        for g in row_groups
    )
    doc_id_stats = [group.column(0).statistics for group in row_groups]
    assert all(prev.max <= curr.min for prev, curr in pairwise(doc_id_stats))
    plan = get_executed_plan(store.documents().where("doc_id = 128").select("start"))
    assert "EqualTo(doc_id,128)" in plan and "ids#" not in plan


def test_handles_empty_input_and_rejects_existing_store(spark, vocabulary, tmp_path):
    empty_df = documents(spark, [])
    assert pack_documents(empty_df, vocabulary).collect() == []
    store = write_token_store(empty_df, vocabulary, str(tmp_path))
    assert store.documents().collect() == store.token_range(0, 10).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(empty_df, vocabulary, str(tmp_path))


def test_cost_ties_prefer_later_split():
    assert find_optimal_splits([0, 1, 2, 3, 4], [0] * 5, length=3) == [0, 3, 4]


def test_assemble_sequences_handles_empty_input(spark):
    empty_df = spark.createDataFrame(
        [], "sequence_id INT, offset INT, length INT, ids ARRAY<INT>"
    )
    assert assemble_sequences(empty_df, length=8, pad_id=0).collect() == []


def test_storage_and_packing_reports_cover_all_sample_tokens(
    spark, sample_dir, plain_ids
):
    docs = sorted(read_table(spark, sample_dir, "documents").collect())
    ids_by_doc = {doc.doc_id: plain_ids(doc.text) for doc in docs}
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert sorted(stored_token_ids(spark, sample_dir).collect()) == [
        (doc_id, start, len(ids), reference_crc(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    for segment in sorted(packed_sequences(spark, sample_dir).collect()):
        ids = ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == reference_crc(
            ids[segment.start : segment.start + segment.length]
        )
        assert segment.offset + segment.length <= 4096
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
