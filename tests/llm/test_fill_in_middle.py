import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan, prose
from tillcast.llm.fill_in_middle import InfillingSettings, fill_in_middle, restore_text
from tillcast.llm.tables import read_table

LINE_INFILLING = InfillingSettings(
    r"[^\n]+\n?|\n", 7, 50, 50, ("<|pre|>", "<|mid|>", "<|suf|>")
)


def reference_example(doc_id, text, infilling):
    text = text or ""
    units = re.findall(infilling.unit, text)
    digest = hashlib.sha256(f"{infilling.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    has_sentinel = any(sentinel in text for sentinel in infilling.sentinels)
    if (
        not text
        or doc_id is None
        or has_sentinel
        or draws[2] % 100 >= infilling.cut_percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = map(str.__add__, infilling.sentinels, parts)
    form = "spm" if draws[3] % 100 < infilling.suffix_first_percent else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return doc_id, len(units), form, len(parts[0]), len(parts[1]), output, text


@pytest.mark.parametrize("infilling", [InfillingSettings(), LINE_INFILLING])
def test_examples_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(1)
    # These fragments often put partial sentinels at a split point.
    fragments = [*"<>PSM\n😀é ", "<S", "M>", "word", "<|pre", "suf|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)]
    rows = [*enumerate([*EDGE_CASE_TEXTS * 3, *texts, "a <M> b <|mid|>"], start=-9)]
    rows += [
        (None, "no id"),
        (5, "twice over"),
        (5, "twice over"),
        (2**63 - 1, "last id"),
    ]
    rows += [
        (n, text) for n in (1, 2) for text in (prose(n, 200_000), "1\n" * 1_000_000)
    ]
    examples = fill_in_middle(
        documents(spark, rows, "form", "cuts", "output"), infilling
    )
    restored = restore_text(F.col("output"), F.col("form"), infilling)
    actual = Counter(map(tuple, examples.withColumn("restored", restored).collect()))
    assert actual == Counter(reference_example(*row, infilling) for row in rows)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    assert any(row[3] == 0 for row in actual) and any(row[4] == 0 for row in actual)


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "[a-z]*"},
        {"sentinels": ("<P>", "<P>", "<S>")},
        {"sentinels": ("|P|", "<M>", "<S>")},
        {"sentinels": ("<P>", "", "<S>")},
    ],
)
def test_rejects_settings_that_break_round_trip(options):
    with pytest.raises(ValueError):
        InfillingSettings(**options)


def test_raises_when_unit_pattern_skips_characters(spark):
    with pytest.raises(PythonException, match="do not cover"):
        fill_in_middle(
            documents(spark, ["a b"]), InfillingSettings(unit="[a-z]")
        ).collect()


def test_avoids_shuffle_and_handles_empty_input(spark, sample_dir):
    plan = get_executed_plan(fill_in_middle(read_table(spark, sample_dir, "documents")))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert fill_in_middle(documents(spark, [])).collect() == []
