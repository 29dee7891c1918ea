"""Document quality scoring with weak supervision.

Rules act as labeling functions that vote for or against a document, or abstain. No labels are
needed: expectation-maximization estimates each rule's accuracy from rule agreement across the
corpus (Ratner et al., "Data Programming", 2016). Documents are scored by posterior probability, so
a single unusual feature does not cause rejection.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tasks import make_text_udf
from tillcast.llm.words import Words, mix64
from tillcast.sources.folders import materialize

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
PROSE_WORD_PATTERN = (
    r"""^[("'«“‘¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[)"'»”’]?[.,;:!?…]?[)"'»”’]?$"""
)
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&|<>~^=+]{2}"

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for was on with as be by at this from are "
    "der die das und den von zu mit ist des sich nicht auf für ein eine dem "
    "de la le et les un une du que est pour qui dans par pas sur au en "
    "el y los del se las por con no su para es al"
).split()

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_finished_lines",
    "n_prose_words",
    "n_function_words",
    "n_letterless_words",
    "n_shouted_words",
    "n_marked_words",
    "n_echoes",
    "n_repeat_pairs",
)
_COUNTS_TYPE = pa.struct([(name, pa.int64()) for name in COUNT_COLUMNS])


@dataclass(frozen=True)
class QualityRule:
    """A labeling function that votes on the ratio ``count / per``.

    The vote is negative outside ``tolerated`` and positive inside ``typical``. The rule abstains
    otherwise, or when the denominator is zero.
    """

    name: str
    count: str
    per: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] | None = None

    def vote(self) -> Column:
        """Return the vote as a column: 1 (good), -1 (bad) or 0 (abstain)."""
        ratio = F.try_divide(self.count, self.per)
        vote = F.when(~ratio.between(*self.tolerated), -1)
        if self.typical:
            vote = vote.when(ratio.between(*self.typical), 1)
        return vote.otherwise(0)


QUALITY_RULES = (
    QualityRule("prose_words", "n_prose_words", "n_words", (0.6, 1), typical=(0.75, 1)),
    QualityRule(
        "function_words", "n_function_words", "n_words", (0.03, 1), typical=(0.08, 0.6)
    ),
    QualityRule(
        "finished_lines", "n_finished_lines", "n_lines", (0.12, 1), typical=(0.95, 1)
    ),
    QualityRule("word_length", "word_chars", "n_words", (3, 10)),
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.1)),
    QualityRule("letterless_words", "n_letterless_words", "n_words", (0, 0.2)),
    QualityRule("shouting", "n_shouted_words", "n_words", (0, 0.4)),
    QualityRule("runs_of_marks", "n_marked_words", "n_words", (0, 0.2)),
    QualityRule("echoes", "n_echoes", "n_words", (0, 0.25)),
    QualityRule("repeated_pairs", "n_repeat_pairs", "n_words", (0, 0.6)),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.3)),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", (0, 0.2)),
)


def _duplicate_mask(keys: np.ndarray, first_too: bool = False) -> np.ndarray:
    return pd.Series(keys).duplicated(keep=False if first_too else "first").to_numpy()


def _hash_words_per_text(words: Words) -> np.ndarray:
    return mix64((words.text_index << 32) | words.codes)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = pc.split_pattern(texts, "\n")
    lines = Words.from_parts(
        parts, pc.not_equal(pc.ascii_trim_whitespace(parts.flatten()), "")
    )
    last_char = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.vocabulary), -1)
    has_terminal_punct = pc.is_in(last_char, pa.array(list('.!?…"”»。'))).to_numpy(
        zero_copy_only=False
    )
    return {
        "n_lines": lines.counts,
        "n_dup_lines": lines.total(_duplicate_mask(_hash_words_per_text(lines))),
        "n_finished_lines": lines.total(has_terminal_punct[lines.codes]),
    }


def _count_text_features(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)

    def map_words(func, *args) -> np.ndarray:
        return func(words.vocabulary, *args).to_numpy(zero_copy_only=False)[words.codes]

    keys = _hash_words_per_text(words)
    is_local_repeat = np.zeros(len(keys), bool)
    for lag in (1, 2):
        is_local_repeat[lag:] |= keys[lag:] == keys[:-lag]
    ngrams = words.window_hashes(keys, REPEAT_WINDOW)
    starts_repeat = _duplicate_mask(ngrams, first_too=True) & (
        words.remaining >= REPEAT_WINDOW
    )
    index = np.arange(len(keys))
    in_repeat = np.maximum.accumulate(starts_repeat * (index + REPEAT_WINDOW)) > index
    features = {
        "word_chars": map_words(pc.utf8_length),
        "n_symbols": map_words(pc.count_substring_regex, SYMBOL_PATTERN),
        "n_repeat_words": in_repeat,
        "n_prose_words": map_words(pc.match_substring_regex, PROSE_WORD_PATTERN)
        & ~is_local_repeat,
        "n_function_words": map_words(pc.is_in, pa.array(FUNCTION_WORDS))
        & ~is_local_repeat,
        "n_letterless_words": ~map_words(pc.match_substring_regex, r"\pL"),
        "n_shouted_words": map_words(pc.utf8_is_upper),
        "n_marked_words": map_words(pc.match_substring_regex, PUNCTUATION_RUN_PATTERN),
        "n_echoes": is_local_repeat,
        "n_repeat_pairs": _duplicate_mask(words.window_hashes(keys, 2)),
    }
    counts = {name: words.total(values) for name, values in features.items()}
    counts |= {"n_words": words.counts, **_count_lines(texts)}
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def compute_text_counts(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` followed by the ``COUNT_COLUMNS`` for each row's ``text``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, ``n_repeat_words`` counts words in 8-grams that occur more than once in the text,
    and ``n_echoes`` counts words that equal one of the two preceding words.
    """
    count_udf = make_text_udf(docs.sparkSession, _count_text_features, _COUNTS_TYPE)
    with_counts = docs.select(*passthrough_cols, count_udf("text").alias("counts"))
    return with_counts.select("*", "counts.*").drop("counts")


def _log_odds(probability):
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[QualityRule, float]

    def probability(self) -> Column:
        """Return the posterior probability that a row of :func:`compute_text_counts` is good."""
        votes = [
            rule.vote() * float(_log_odds(a)) for rule, a in self.accuracies.items()
        ]
        return 1 / (1 + F.exp(-sum(votes, F.lit(float(_log_odds(self.good_share))))))


def estimate_accuracies(
    votes: np.ndarray, n_docs: np.ndarray, prior: float = 0.8, prior_docs: float = 20.0
) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and the rule accuracies from vote pattern counts by EM.

    Each estimate starts at ``prior`` and is smoothed toward it with a pseudocount of
    ``prior_docs``. Accuracies are clipped above 0.5 so that a vote is never inverted, and below 1
    so that correlated rules cannot override all the others.
    """
    good_share = prior
    accuracies = np.full(votes.shape[1], prior)
    for _ in range(500):
        p_good = 1 / (
            1 + np.exp(-_log_odds(good_share) - votes @ _log_odds(accuracies))
        )
        n_correct = (n_docs * p_good) @ (votes > 0) + (n_docs * (1 - p_good)) @ (
            votes < 0
        )
        previous = accuracies
        accuracies = (n_correct + prior * prior_docs) / (
            n_docs @ (votes != 0) + prior_docs
        )
        accuracies = accuracies.clip(0.55, 0.99)
        good_share = (n_docs @ p_good + prior * prior_docs) / (
            n_docs.sum() + prior_docs
        )
        good_share = float(np.clip(good_share, 0.01, 0.99))
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return good_share, accuracies


def fit_label_model(
    counts: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """Fit the label model on all rows of :func:`compute_text_counts`.

    Documents with the same votes are equivalent to the model, so Spark aggregates the vote patterns
    once and EM runs on those alone: at most 3 ** len(rules) rows, regardless of corpus size.
    """
    patterns = counts.groupBy(*[rule.vote().alias(rule.name) for rule in rules]).count()
    table = np.array(sorted(patterns.collect()), float).reshape(-1, len(rules) + 1)
    good_share, accuracies = estimate_accuracies(table[:, :-1], table[:, -1])
    return LabelModel(good_share, dict(zip(rules, accuracies.tolist())))


@dataclass(frozen=True)
class QualitySettings:
    """Quality rules, the posterior threshold, and hard filters that apply regardless of votes."""

    rules: Sequence[QualityRule] = QUALITY_RULES
    min_probability: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30

    def verdicts(self, model: LabelModel) -> dict[str, Column]:
        """Build the score and pass/fail columns for the output of :func:`compute_text_counts`."""
        n_words = F.col("n_words")
        p_good = model.probability()
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        failed = (n_words < self.min_words) | is_repetitive
        violations = [F.when(rule.vote() < 0, rule.name) for rule in self.rules]
        return {
            "base_failed": failed,
            "kept": ~failed & (p_good >= self.min_probability),
            "p_good": p_good,
            "objections": F.array_compact(F.array(*violations)),
        }


def score_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Score the quality of each document.

    Texts that are too short or too repetitive fail the hard filters. The rest are kept if
    ``p_good`` meets the threshold.

    Returns:
        One row per input row: ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``,
        ``p_good`` and ``objections`` (the names of the rules that voted against the document).

    Every row is scored on its full text, including duplicates and rows with a null id. Null and
    empty texts have zero counts and fail. Other columns are dropped, regardless of name. Empty
    input returns an empty DataFrame.
    """
    counts = materialize(compute_text_counts(docs, "doc_id"))
    return counts.withColumns(
        settings.verdicts(fit_label_model(counts, settings.rules))
    )


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, preserving all columns regardless of name.

    The set of rejected documents is too large to broadcast. Counts are therefore computed twice,
    to fit the model and to apply it, which avoids shuffling or materializing the texts.
    """
    model = fit_label_model(compute_text_counts(docs), settings.rules)
    with_counts = compute_text_counts(docs, F.struct("*").alias("row"))
    return with_counts.where(settings.verdicts(model)["kept"]).select("row.*")
