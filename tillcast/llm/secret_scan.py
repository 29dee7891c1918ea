"""Secret detection and redaction.

Three regexes match known secret formats. The scanner also parses assignments, propagates
constants between variables, and scores each literal by the name it is ultimately assigned to.
This catches short, unusually formatted, concatenated and aliased secrets, and skips placeholders.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.assignments import ASSIGNMENT_SIGN, parse_assignments
from tillcast.llm.spelling import Spelling, resolve_spellings
from tillcast.llm.tasks import make_text_udf

# Finding kind -> (regex whose capture group is the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
FINDING_KINDS = (*SECRET_PATTERNS, "literal", "propagated")

# Confidence that a name holds a secret. Names are matched as lowercase, space-separated words.
SENSITIVE_NAMES = {
    r"pass(word|wd|phrase)|secret|credential": 1.0,
    r"(api|access|private|signing|encryption|master|account|auth|license|session) ?key": 1.0,
    r"token\b|\b(pwd|pass|auth|authorization|bearer)$": 0.9,
    r"\b(key|salt|dsn)$": 0.55,
}
# Names that hold metadata about a secret rather than the secret itself.
METADATA_NAME_PATTERN = (
    r"\b(file|path|dir|url|uri|name|id|type|len|length|size|count|field|label|header|hint|prompt"
    r"|policy|ttl|expiry|timeout|env|var|endpoint)$"
    r"|^(max|min|num|is|has|use|eos|bos|pad|unk|public|invalid|wrong|forgot)\b"
)

_PREFILTER_PATTERN = rf"{ASSIGNMENT_SIGN}|AKIA|[0-9a-f]{{16}}"
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
        ("match_start", pa.int64()),
    ]
)


class Span(NamedTuple):
    """A detected secret. Offsets are in code points, and ``end`` is exclusive.

    The secret begins at ``start``. ``match_start`` is earlier if the regex also matched its name.
    """

    kind: str
    start: int
    end: int
    score: float
    match_start: int


def _normalize_name(name: str) -> str:
    return " ".join(_NAME_WORD_PATTERN.findall(name)).lower()


def _score_name(name: str) -> float:
    normalized = _normalize_name(name)
    scores = [
        score
        for pattern, score in SENSITIVE_NAMES.items()
        if re.search(pattern, normalized)
    ]
    return (
        0.0
        if not scores or re.search(METADATA_NAME_PATTERN, normalized)
        else max(scores)
    )


def _is_high_confidence_name(name: str) -> bool:
    """Return whether the name ends in a high-confidence keyword, e.g. ``db_password``."""
    keywords = "|".join(
        pattern for pattern, score in SENSITIVE_NAMES.items() if score == 1
    )
    return bool(re.search(f"({keywords})s?$", _normalize_name(name)))


def _score_value(name: str, counts: Spelling) -> float:
    if counts.length < 6 or not counts.meant:
        return 0.0
    # An unquoted plain word is likely prose or a variable; a quoted phrase is likely a message.
    has_mixed_chars = counts.letters and (counts.digits or counts.signs)
    is_quoted_word = counts.quoted and not counts.spaces
    if not (
        has_mixed_chars
        or is_quoted_word
        or ((counts.quoted or counts.digits) and _is_high_confidence_name(name))
    ):
        return 0.0
    return min(1.0, 0.5 + counts.bits / 128)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(1), 1.0, match.start())


def _find_assignment_spans(text: str, min_score: float) -> Iterator[Span]:
    sensitive_targets = [
        target for target in parse_assignments(text) if _score_name(target.name)
    ]
    char_counts = resolve_spellings(text, sensitive_targets)
    visited = set()
    for target in sensitive_targets:
        score = _score_name(target.name) * _score_value(
            target.name, char_counts[target]
        )
        if not score or score < min_score:
            continue
        stack = [target]
        while stack:
            if (source := stack.pop()) not in visited:
                visited.add(source)
                stack += source.sources
                kind = "literal" if source is target else "propagated"
                for literal in source.literals:
                    yield Span(kind, literal.start, literal.end, score, literal.start)


def find_secret_spans(text: str, min_score: float = 0.5) -> list[Span]:
    """Return all findings in a text, sorted by start offset, then in ``FINDING_KINDS`` order."""
    spans = list(_find_pattern_spans(text))
    seen = {(span.start, span.end) for span in spans}
    for span in _find_assignment_spans(text, min_score):
        if (span.start, span.end) not in seen:
            seen.add((span.start, span.end))
            spans.append(span)
    return sorted(
        spans, key=lambda span: (span.start, FINDING_KINDS.index(span.kind), span.end)
    )


def _scan_candidate_texts(
    docs: DataFrame, scan_fn: Callable[[str], object], return_type: pa.DataType
) -> Column:
    """Apply ``scan_fn`` to texts that match the prefilter, returning null for the rest."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for index in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).tolist():
            results[index] = scan_fn(texts[index].as_py())
        return pa.array(results, return_type)

    return make_text_udf(docs.sparkSession, scan_batch, return_type)("text")


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of :class:`Span` structs, for each row.

    A span covers only the secret, not its name or quotes. ``SECRET_PATTERNS`` matches are always
    reported. A ``literal`` value is assigned directly to a sensitive name, and a ``propagated``
    value reaches one through other variables; both must score at least ``min_score``.

    Each row is scanned independently and in full, including duplicates and rows with a null id.
    Null and empty texts have no spans. All other columns are dropped, regardless of name. Empty
    input returns an empty DataFrame.
    """
    spans = _scan_candidate_texts(
        docs, lambda text: find_secret_spans(text, min_score), pa.list_(_SPAN_TYPE)
    )
    return docs.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    marker: str = "[SECRET]",
    min_score: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans that :func:`find_secrets` detects in ``text`` with ``marker``.

    Overlapping spans are merged into one marker. If ``length_column`` exists, it is updated for
    redacted rows. Rows without findings, including null and empty texts, are unchanged, as are all
    other columns, regardless of name. Long texts are redacted in full, and duplicate rows are
    redacted independently. Empty input returns an empty DataFrame.
    """

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for span in find_secret_spans(text, min_score):
            if span.start >= cursor:
                parts += [text[cursor : span.start], marker]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    redacted_text = _scan_candidate_texts(docs, redact_text, pa.string())
    updates = {"text": F.coalesce(redacted_text, "text")}
    if length_column in docs.columns:
        updates[length_column] = F.coalesce(F.length(redacted_text), length_column)
    return docs.withColumns(updates)
