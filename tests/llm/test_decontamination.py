import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_no_python_udfs,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
)
from tests.support import configured, frame
from tillcast.llm import decontamination
from tillcast.llm.decontamination import drop_contaminated, find_contamination
from tillcast.llm.tables import SCHEMAS


def reference_hits(text, items, span=13):
    def tokenize(value):
        return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", ascii_lower(value))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(span, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_matches_reference(spark, texts, items, **options):
    docs = documents(spark, texts, "words", "at", "item_id", "spans")
    result_df = find_contamination(
        docs, frame(spark, SCHEMAS["benchmark"], items), **options
    )
    rows_by_id = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        n_words, hit_positions, item_ids = reference_hits(
            text, items, options.get("span", 13)
        )
        row = rows_by_id[doc_id]
        assert [
            pos for span in row.spans for pos in range(span.start, span.end)
        ] == hit_positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert row.contaminated == (
            bool(hit_positions) and 20 * len(hit_positions) >= n_words
        )
    return result_df


@pytest.mark.parametrize("span", [13, 5])
def test_finds_all_matching_spans_with_ties_and_short_items(spark, monkeypatch, span):
    monkeypatch.setattr(decontamination, "_SEGMENT_WORDS", 9)
    rng = random.Random(span)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "B", "é"], k=n_words))

    items = [(n, random_text(n)) for n in range(4, 40)]
    items += [(1, "Solo"), (2, "two, words"), (3, "a a a"), (50, "a " * 30)]
    texts = [
        f"{random_text(30)} {text} {random_text(rng.randrange(9))}" for _, text in items
    ]
    assert_matches_reference(
        spark, [*texts, *[text for _, text in items], "a " * 100], items, span=span
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_edge_case_rows_and_threshold_boundaries(spark, max_broadcast_bytes):
    item = prose(1, 40).split()
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (None, "ÉTÉ"),
        (8, None),
        (9, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{prose(n, 9)} {' '.join(item[n : n + 13])} {prose(n, 5)}"
            for n in range(28)
        ],
        " ".join(item[5:17]),
        "_-_".join(item).upper(),
        " ".join(item[:13]) + " " + prose(2, 247),
        " ".join(item[:13]) + " " + prose(2, 248),
        prose(3, 120_000) + " " + " ".join(item[-13:]),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = assert_matches_reference(
            spark, texts, items, max_broadcast_bytes=max_broadcast_bytes
        )
    assert ("BroadcastHashJoin" in get_executed_plan(result_df)) == bool(
        max_broadcast_bytes
    )
    assert_no_python_udfs(result_df)


def test_shared_preamble_hits_are_extended_once_per_document(spark, monkeypatch):
    hit_counts = []

    def spy_extended_hits(*args, original=decontamination._extended_hits):
        hit_counts.append(original(*args).count())
        return original(*args)

    monkeypatch.setattr(decontamination, "_extended_hits", spy_extended_hits)
    preamble = prose(0, 40)
    items = [(n, f"{preamble} {prose(n, 10)}") for n in range(1, 10_001)]
    texts = [
        f"{prose(f'doc {n}', 9)} {preamble} {prose(f'end {n}', 9)}" for n in range(2)
    ]
    for n_items in (100, 10_000):
        assert_matches_reference(
            spark, [*texts, items[7][1], items[7][1][-110:]], items[:n_items]
        )
    # Extra items can only add the few possible match extents of the preamble's last fingerprints.
    assert hit_counts[0] < 4 * 40 and hit_counts[1] - hit_counts[0] <= 4 * 6


def test_filter_evaluates_rows_independently_and_preserves_columns(spark):
    item, clean = prose(1, 20), prose(2, 20)
    rows = [(1, item), (1, item), (1, clean), (None, item), (None, None)]
    benchmark_df = frame(spark, SCHEMAS["benchmark"], [(0, item)])
    actual = drop_contaminated(
        documents(spark, rows, "contaminated"), benchmark_df
    ).collect()
    assert sorted(map(tuple, actual), key=str) == [
        (1, clean, "mine"),
        (None, None, "mine"),
    ]
    assert find_contamination(documents(spark, rows), benchmark_df).count() == 4


def test_empty_tables(spark):
    assert_matches_reference(spark, [prose(1, 30), None], [])
    assert assert_matches_reference(spark, [], [(1, "word")]).count() == 0
