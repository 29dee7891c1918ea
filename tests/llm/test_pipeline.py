"""End-to-end pipeline tests on a corpus with a test case for each stage. The credential is fake."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import arrow_table, list_scratch_tables
from tillcast.llm.__main__ import main
from tillcast.llm.tables import SCHEMAS

BENCHMARK_ITEMS = [(10, prose(100, 30)), (9, prose(101, 30))]
CLEAN_DOCS = {doc_id: prose(doc_id, 150) for doc_id in range(1, 9)} | {
    9: prose(9, 30_000)
}
DIRTY_DOCS = {
    10: " | ".join(prose(10, 150).split()),
    11: CLEAN_DOCS[1],
    12: CLEAN_DOCS[2] + " The end.",
    13: f"{prose(13, 100)} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1]}",
    14: f'{prose(14, 80)} db_pass = "t0p!Sec" {prose(15, 80)}',
}


def write_corpus(directory, docs):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in docs
    ]
    pq.write_table(
        arrow_table(SCHEMAS["documents"], rows), directory / "documents.parquet"
    )
    pq.write_table(
        arrow_table(SCHEMAS["benchmark"], BENCHMARK_ITEMS),
        directory / "benchmark.parquet",
    )
    return str(directory)


@pytest.fixture
def corpus_dir(tmp_path):
    edge_cases = [(3, CLEAN_DOCS[3]), *enumerate(EDGE_CASE_TEXTS, 20)]
    return write_corpus(
        tmp_path, [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), *edge_cases]
    )


def test_each_stage_cleans_only_its_target_documents(spark, corpus_dir, plain_ids):
    tables_before = list_scratch_tables(spark)
    segments = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out").collect()
    assert list_scratch_tables(spark) == tables_before
    extra_ids_by_stage = {
        "quality": [3, 11, 12, 13, 14],
        "near_duplicates": [13, 14],
        "decontamination": [14],
        "secrets": [14],
    }
    input_dtypes = spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    for stage, extra_ids in extra_ids_by_stage.items():
        docs = spark.read.parquet(f"{corpus_dir}/out/{stage}")
        assert docs.dtypes == input_dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            [*CLEAN_DOCS, *extra_ids]
        )

    expected_docs = CLEAN_DOCS | {14: DIRTY_DOCS[14].replace("t0p!Sec", "[SECRET]")}
    assert sorted(map(tuple, docs.collect())) == [
        (doc_id, text, None, "web", len(text)) for doc_id, text in expected_docs.items()
    ]
    segments.sort(key=lambda segment: (segment.sequence_id, segment.offset))
    packed_ids = [token for segment in segments for token in segment.ids]
    assert packed_ids == [
        token for text in expected_docs.values() for token in plain_ids(text)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_cli_saves_report(spark, corpus_dir):
    main(["benchmark_overlap", corpus_dir, "--save", f"{corpus_dir}/report"])
    (row,) = spark.read.parquet(f"{corpus_dir}/report").where("n_hit > 0").collect()
    assert tuple(row) == (13, 160, 60, 2, hashlib.sha256(b"10,9").hexdigest(), True)
