import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    prose,
    split_words,
)
from tests.support import configured
from tillcast.llm.language_model import score_documents, train_language_model
from tillcast.llm.maxent import Architecture, MaxEnt, Tokens
from tillcast.llm.queries import language_model_scores
from tillcast.llm.tables import read_table

SMALL_ARCHITECTURE = Architecture(width=8, hash_bits=14)


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


@pytest.mark.parametrize("max_frequent_words", [0, 10, 1_000_000])
def test_unigram_scores_are_exact_for_any_frequent_word_limit(
    spark, max_frequent_words
):
    train_texts = [*EDGE_CASE_TEXTS, prose(1, 3000), prose(1, 3000), prose(2, 200_000)]
    rows = [
        *enumerate([*train_texts, "never seen the"]),
        (None, "one"),
        (3, "one"),
        (3, "other"),
    ]
    model = train_language_model(
        documents(spark, train_texts, "task", "word"),
        SMALL_ARCHITECTURE,
        1,
        max_frequent_words=max_frequent_words,
    )
    counts = Counter(token for text in train_texts for token in tokenize(text))
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    smoothed_total = counts.total() + len(counts) + 1

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        return (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            round(score, 3),
        )

    scored = score_documents(documents(spark, rows, "score", "serial"), model).collect()
    assert Counter((*row[:3], round(row.base_score, 3)) for row in scored) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert all(-math.inf < row.score < 0 for row in scored)


@pytest.mark.parametrize("distance", [1, 2])
def test_distributed_training_learns_word_order(spark, distance):
    rng = random.Random(0)

    def generate_sentence():
        word_ids = rng.choices(range(20), k=distance)
        while len(word_ids) < 300:
            word_ids.append((7 * word_ids[-distance] + rng.randrange(2)) % 20)
        return [f"w{word_id}" for word_id in word_ids]

    train_df = documents(spark, [" ".join(generate_sentence()) for _ in range(900)])
    model = train_language_model(train_df, SMALL_ARCHITECTURE, tokens_per_task=1000)
    held_out_words = generate_sentence()
    texts = [
        " ".join(held_out_words),
        " ".join(rng.sample(held_out_words, len(held_out_words))),
    ]
    scores = collect_by_id(score_documents(documents(spark, texts), model))
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[1].score < scores[1].base_score
    # The optimal perplexity is 2 given the word `distance` positions back, and 20 without it.
    assert 2 <= 10 ** (-scores[0].score / scores[0].n_tokens) < 3


def test_probabilities_sum_to_one(spark):
    model = train_language_model(
        documents(spark, [prose(n, 500) for n in range(9)]), SMALL_ARCHITECTURE
    )
    lexicon = model.lexicon.value
    assert (
        lexicon.mass.sum()
        == model.n_tokens + model.n_words + SMALL_ARCHITECTURE.n_shared
    )
    tokens = Tokens.of(pa.array(["of the"] * len(lexicon.mass)))
    slots = np.repeat(np.arange(len(lexicon.mass)), 3)
    log_probs = MaxEnt(SMALL_ARCHITECTURE, lexicon, model.weights.value).log10_shares(
        tokens, slots
    )
    assert lexicon.mass @ 10 ** log_probs.reshape(-1, 3) == pytest.approx(
        [1, 1, 1], abs=1e-5
    )


def test_weights_are_independent_of_partitioning(spark):
    texts = [prose(n, 2000) for n in range(60)]
    docs = documents(spark, [*texts, (0, texts[0]), (None, None)])
    first = train_language_model(docs, SMALL_ARCHITECTURE, tokens_per_task=1000)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        second = train_language_model(
            docs.repartition(7), SMALL_ARCHITECTURE, tokens_per_task=1000
        )
    assert (
        first.weights.value.any()
        and (first.weights.value == second.weights.value).all()
    )


def test_score_and_gradient_step_match_dense_softmax(spark):
    texts = [prose(n, 300) for n in range(4)]
    model = train_language_model(
        documents(spark, texts), SMALL_ARCHITECTURE, n_mixings=1
    )
    lexicon = model.lexicon.value
    weights = model.weights.value
    width = SMALL_ARCHITECTURE.width
    tokens = Tokens.of(pa.array(texts[:1]))
    slots, counts = lexicon.look_up(tokens)
    learner = MaxEnt(SMALL_ARCHITECTURE, lexicon, weights.copy())
    ((weight_rows, _, _),) = learner._steps(tokens, slots)
    features = np.array(
        [np.bincount(indices, minlength=len(weights)) for indices in weight_rows.T]
    )

    mass = lexicon.mass.reshape(width, width)
    priors = np.vstack(
        [np.tile(mass.sum(axis=1), (len(slots), 1)), mass[slots // width]]
    )
    probs = priors * np.exp(features @ weights)
    probs /= probs.sum(axis=1, keepdims=True)
    targets = np.eye(width)[np.concatenate([slots // width, slots % width])]
    within_slot_probs = (counts + 1) / lexicon.mass[slots]
    score = np.log10(probs[targets == 1]).sum() + np.log10(within_slot_probs).sum()
    assert score_documents(
        documents(spark, texts[:1]), model
    ).first().score == pytest.approx(score)

    step = (
        features.T
        @ (targets - probs)
        / (features.sum(axis=0) + 1 / SMALL_ARCHITECTURE.learning_rate)[:, None]
    )
    learner.learn(tokens, slots)
    assert np.allclose(learner.weights, weights + step, atol=1e-5)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    held_out_ids = {
        doc.doc_id for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 7 == 2
    }
    n_tokens = sum(
        len(tokenize(doc.text)) for doc in docs if doc.doc_id not in held_out_ids
    )
    rows = language_model_scores(spark, sample_dir).where("held_out").collect()
    assert {(row.doc_id, row.train_tokens) for row in rows} == {
        (n, n_tokens) for n in held_out_ids
    }
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []), SMALL_ARCHITECTURE)
    assert score_documents(documents(spark, []), model).collect() == []
    (row,) = score_documents(documents(spark, ["two words"]), model).collect()
    assert row[:4] == (0, 3, 0, 0.0)
    assert row.score == pytest.approx(-3 * math.log10(SMALL_ARCHITECTURE.n_shared))
