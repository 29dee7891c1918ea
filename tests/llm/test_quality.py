import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    split_words,
)
from tillcast.llm.quality import (
    drop_low_quality,
    estimate_accuracies,
    fit_label_model,
    score_quality,
)
from tillcast.llm.queries import document_quality


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def test_counts_match_reference(spark):
    passage = prose(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        prose(2, 19),
        prose(2, 20),
        f"{passage} {prose(3, 70)} {passage}",
        f"{passage} {prose(3, 69)} {passage}",
        "a#b <c> & 50% $*|",
        prose(4, 250_000) + f"\n{passage}\n{passage}",
    ]
    scores = collect_by_id(
        score_quality(documents(spark, texts, "n_words", "kept", "counts"))
    )
    for doc_id, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: scores[doc_id][name] for name in expected} == expected
        assert scores[doc_id].kept == (not expected["base_failed"])


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    prior_good, estimates = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert prior_good == pytest.approx(0.7, abs=0.02)
    assert estimates == pytest.approx(accuracies, abs=0.02)


def test_one_failed_rule_is_tolerated_but_several_are_not(spark):
    # Synthetic texts, deliberately corrupted for this test.
    words = prose(99, 120).split()
    corrupted = [" | ".join(words), "*** ".join(words), "!! ".join(words).upper()]
    prices = prose(98, 120) + " Only" + "".join(f" ${n}" for n in range(16)) + " today."
    clean = [prose(seed, 90) for seed in range(40)]
    scores = collect_by_id(
        score_quality(documents(spark, [prices, *corrupted, *clean]))
    )
    assert scores[0].objections == ["symbols"]
    assert [doc_id for doc_id, row in sorted(scores.items()) if not row.kept] == [
        1,
        2,
        3,
    ]
    assert not any(row.base_failed for row in scores.values())


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_df = (
        document_quality(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    agreement = [row.kept == bool(row.quality) for row in labeled_df.collect()]
    assert len(agreement) > 50 and np.mean(agreement) >= 0.98


def test_filter_applies_per_row_and_preserves_columns(spark):
    good_text = prose(1, 60)
    rows = [
        (1, good_text),
        (1, good_text),
        (1, "short"),
        (None, good_text),
        (None, None),
        (2, ""),
    ]
    docs = documents(spark, rows, "row", "counts")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert get_executed_plan(filtered_df).count(
        "apply("
    ) == 1 and "Join" not in get_executed_plan(filtered_df)
    expected = [(doc_id, good_text, "mine", "mine") for doc_id in (1, 1, None)]
    assert Counter(map(tuple, filtered_df.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_posterior_matches_bayes_rule(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(n, 30 * n) for n in range(1, 9)],
        "$$$ ### " * 40,
        "BUY NOW " * 30,
    ]
    scored_df = score_quality(documents(spark, texts))
    model = fit_label_model(scored_df)
    rows = scored_df.select(
        "p_good", *[rule.vote() for rule in model.accuracies]
    ).collect()
    for p_good, *votes in rows:
        joint_good = model.good_share
        joint_bad = 1 - model.good_share
        for vote, accuracy in zip(votes, model.accuracies.values()):
            joint_good *= {1: accuracy, 0: 1, -1: 1 - accuracy}[vote]
            joint_bad *= {1: 1 - accuracy, 0: 1, -1: accuracy}[vote]
        assert p_good == pytest.approx(joint_good / (joint_good + joint_bad))
    assert min(rows).p_good < 0.5 < max(rows).p_good
