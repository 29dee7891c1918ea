"""Detect benchmark passages in training text by winnowing, using only DataFrame functions.

Both sides hash their k-grams and keep the minimum hash in each sliding window (Schleimer, Wilkerson
and Aiken, 2003). Any sufficiently long shared span contains a full window, so both sides select the
same k-gram from it. The fingerprints are joined, and each hit is extended left and right to the
bounds of the passages that selected it. Looking up those words in the benchmark's passages
eliminates hash collisions, so the result is exact.

Fingerprints and passages are deduplicated across items, so a document matches a common preamble
only once. Item ids are resolved at the end, once per distinct set of matches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import drop_documents, select_keyed_texts
from tillcast.operators.skew import lookup
from tillcast.sources.folders import materialize

# Digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Estimated size of a broadcast row excluding its text, and of each array entry.
_ROW_BYTES, _ENTRY_BYTES = 80, 32
_SEGMENT_WORDS = 2048

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


@dataclass(frozen=True)
class _Winnower:
    """Selects at least one fingerprint from every passage of ``shortest`` to ``longest`` words."""

    shortest: int
    longest: int

    @property
    def gram(self) -> int:
        return min(self.shortest, max(4, (self.shortest + 1) // 2))

    def fingerprints(self, words: Column, per_window: bool = False) -> Column:
        """Return the word offset (``at``) and ``fingerprint`` of each selected k-gram."""

        def select_fingerprints(gram_hashes: Column) -> Column:
            def unpack_rank(rank: Column) -> Column:
                pos = rank.bitwiseAND(0xFFFFFFFF).cast("int")
                return F.struct(
                    pos.alias("at"), F.get(gram_hashes, pos).alias("fingerprint")
                )

            # Pack the position into the low 32 bits so that ties go to the leftmost minimum hash.
            ranks = F.transform(
                gram_hashes,
                lambda gram_hash, pos: F.shiftleft(gram_hash, 32).bitwiseOR(pos),
            )
            min_ranks = _sliding_reduce(ranks, self.shortest - self.gram + 1, F.least)
            return F.transform(
                min_ranks if per_window else F.array_distinct(min_ranks), unpack_rank
            )

        word_hashes = F.transform(
            words, lambda word: F.xxhash64(F.lit(self.shortest), word)
        )
        return _evaluate_once(
            _sliding_reduce(word_hashes, self.gram, F.xxhash64), select_fingerprints
        )


def _build_winnowers(span: int) -> list[_Winnower]:
    """Build one winnower for items of at least ``span`` words, and finer ones for shorter items."""
    powers = [1 << exponent for exponent in range((span - 1).bit_length())]
    return [
        _Winnower(span, span),
        *[_Winnower(low, min(2 * low, span) - 1) for low in powers],
    ]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it."""
    return F.transform(F.array(value), func)[0]


def _sliding_reduce(
    values: Column, size: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``size`` values by repeatedly doubling the window width."""

    def widen_windows(windows: Column, step: int) -> Column:
        n_windows = F.greatest(F.size(windows) - step, F.lit(0))
        halves = F.slice(windows, 1, n_windows), F.slice(windows, step + 1, n_windows)
        return F.zip_with(*halves, lambda left, right: combine(left, right))

    width = 1
    while width < size:
        step = min(width, size - width)
        values = _evaluate_once(values, lambda windows: widen_windows(windows, step))
        width += step
    return values


def _split_words(text: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _split_segments(span: int) -> Column:
    """Split ``words`` into segments that overlap enough for every passage to fit entirely in one."""
    last_start = F.greatest(F.size("words") - span, F.lit(0))
    offsets = F.sequence(F.lit(0), last_start, F.lit(_SEGMENT_WORDS))

    def build_segment(offset: Column) -> Column:
        words = F.slice("words", offset + 1, _SEGMENT_WORDS + span - 1)
        return F.struct(offset.alias("shift"), words.alias("segment"))

    return F.inline_outer(F.transform(offsets, build_segment))


def _slice_passage(start: Column) -> Column:
    """Return ``needed`` words of ``segment`` from ``start`` as a string, or null if out of bounds."""
    in_bounds = (start >= 0) & (start + F.col("needed") <= F.size("segment"))
    return F.when(
        in_bounds, F.array_join(F.slice("segment", start + 1, F.col("needed")), " ")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in order."""

    def find_runs(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        last_positions = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            starts,
            last_positions,
            lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
        )

    word_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    )
    return _evaluate_once(F.sort_array(F.array_distinct(word_positions)), find_runs)


def _fingerprint_item_passages(benchmark: DataFrame, span: int) -> DataFrame:
    """Return every item ``passage`` with its ``fingerprint`` and that k-gram's offset (``lead``)."""
    passage_length = F.col("needed")
    segment = F.col("segment")
    length_cases = [
        F.when(
            passage_length.between(winnower.shortest, winnower.longest),
            winnower.fingerprints(segment, True),
        )
        for winnower in _build_winnowers(span)
    ]
    return (
        benchmark.select("item_id", _split_words("text").alias("words"))
        .select(
            "item_id",
            F.least(F.size("words"), F.lit(span)).alias("needed"),
            _split_segments(span),
        )
        .withColumn("marks", F.coalesce(*length_cases))
        .select(
            "item_id",
            "needed",
            "segment",
            F.posexplode_outer("marks").alias("start", "mark"),
        )
        .withColumns(
            {
                "passage": _slice_passage(F.col("start")),
                "lead": F.expr("mark.at - start"),
            }
        )
        .where(F.col("passage").isNotNull())
        .select("item_id", "passage", "mark.fingerprint", "lead", "needed")
    )


@dataclass(frozen=True)
class _Index:
    """A materialized lookup table with one row per key, and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, table: DataFrame, row_bytes: Column, max_broadcast_bytes: int
    ) -> "_Index":
        materialized = materialize(table)
        n_bytes = materialized.agg(F.sum(row_bytes + _ROW_BYTES)).first()[0] or 0
        return cls(materialized, n_bytes <= max_broadcast_bytes)

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Left-join the index to ``rows``. A shuffle join spreads skewed keys across tasks."""
        join_keys = self.table.columns[:1]
        if self.is_small:
            return rows.join(F.broadcast(self.table), join_keys, "left")
        return lookup(rows, self.table, join_keys, _DOCUMENT_COLUMNS)


def _extended_hits(docs: DataFrame, fingerprints: _Index, span: int) -> DataFrame:
    """Extend fingerprint hits into candidates, each with a ``passage`` and word range (``place``).

    Every document gets at least one row. A hit has at most one extension per position in a passage,
    regardless of the number of items.
    """
    extents = fingerprints.table.select(F.inline("reaches"))
    passage_lengths = extents.agg(F.collect_set("needed")).first()[0] or [span]
    fingerprint_arrays = [
        winnower.fingerprints(F.col("segment"))
        for winnower in _build_winnowers(span)
        if any(
            winnower.shortest <= length <= winnower.longest
            for length in passage_lengths
        )
    ]
    fingerprinted = (
        select_keyed_texts(docs)
        .withColumn("words", _split_words("text"))
        .withColumn("n_words", F.size("words").cast("long"))
        .select(*_DOCUMENT_COLUMNS, _split_segments(span))
        .withColumn("marks", F.concat(*fingerprint_arrays))
        .select(
            *_DOCUMENT_COLUMNS,
            "shift",
            "segment",
            F.posexplode_outer("marks").alias("nth", "mark")
        )
        .select("*", "mark.*")
    )
    pos, offset = F.col("at"), F.col("shift")
    if not fingerprints.is_small:
        # Shuffle only the words near each fingerprint instead of the whole segment.
        first = F.greatest(pos - span, F.lit(0))
        context = F.slice("segment", first + 1, 2 * span)
        fingerprinted = fingerprinted.withColumns(
            {"segment": context, "shift": offset + first, "at": pos - first}
        )
    start = pos - F.col("lead")
    word_range = F.struct(
        (offset + start).alias("start"), (offset + start + F.col("needed")).alias("end")
    )
    return (
        fingerprints.attach_to(fingerprinted)
        # Keep a row for every document so that clean ones are reported without a second scan.
        .where(F.col("reaches").isNotNull() | (F.coalesce("nth", F.lit(0)) == 0))
        .select("*", F.inline_outer("reaches"))
        .select(
            *_DOCUMENT_COLUMNS,
            word_range.alias("place"),
            _slice_passage(start).alias("passage")
        )
    )


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_bytes: int = 64 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Return per-document contamination scores and the members of each item group.

    An item group (``circle``) is the set of benchmark items that share a passage.
    """
    passages = materialize(_fingerprint_item_passages(benchmark, span))
    extents = F.collect_set(F.struct("lead", "needed")).alias("reaches")
    fingerprint_index = _Index.of(
        passages.groupBy("fingerprint").agg(extents),
        _ENTRY_BYTES * F.size("reaches"),
        max_broadcast_bytes,
    )
    passage_items = passages.select("passage", "item_id").distinct()
    passage_index = _Index.of(
        passage_items.groupBy("passage").agg(
            F.bit_xor(F.xxhash64("item_id")).alias("circle")
        ),
        F.octet_length("passage"),
        max_broadcast_bytes,
    )
    group_items = (
        lookup(passage_items, passage_index.table, ["passage"], ["item_id"])
        .drop("passage")
        .distinct()
    )

    matched_span = F.when(F.col("circle").isNotNull(), F.col("place"))
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, hit: acc + hit.end - hit.start
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    scores = (
        passage_index.attach_to(
            materialize(_extended_hits(docs, fingerprint_index, span))
        )
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            _merge_spans(F.collect_set(matched_span)).alias("spans"),
            F.sort_array(F.collect_set("circle")).alias("circles"),
        )
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", is_contaminated)
    )
    return scores, group_items


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Find the word spans in each document that match a passage of a benchmark item.

    A passage is ``span`` consecutive words of an item (``item_id``, ``text``), or all words of a
    shorter item. ASCII case and punctuation are ignored. The benchmark's fingerprint and passage
    indexes are each broadcast if they fit in ``max_broadcast_bytes``, which avoids shuffling
    document text. Larger indexes use a shuffle join.

    Returns:
        ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (zero-based word offsets, end exclusive),
        ``item_ids``, ``n_hit``, and ``contaminated`` (whether hits cover at least
        ``min_hit_percent`` of the words).

    On both sides, null and empty texts have no words and long texts are not truncated. Rows are
    deduplicated by id and text; a null id is treated like any other id. Items with a null id still
    match but are omitted from ``item_ids``. Other columns are dropped, regardless of name. An empty
    benchmark matches nothing, and an empty ``docs`` returns no rows.
    """
    scores, group_items = _score_contamination(
        docs, benchmark, span, min_hit_percent, max_broadcast_bytes
    )
    scores = materialize(scores.withColumn("finding", F.xxhash64("circles")))
    matched_groups = scores.select(
        "finding", F.explode("circles").alias("circle")
    ).distinct()
    matched_items = (
        lookup(
            materialize(matched_groups),
            materialize(group_items),
            ["circle"],
            ["finding"],
        )
        .groupBy("finding")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    item_index = _Index.of(
        matched_items, _ENTRY_BYTES * F.size("item_ids"), max_broadcast_bytes
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return item_index.attach_to(scores).select(
        *_DOCUMENT_COLUMNS, "spans", item_ids, "n_hit", "contaminated"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated.

    Clean rows, including duplicates, keep all their columns regardless of name. The item id lookup
    is skipped.
    """
    scores, _ = _score_contamination(docs, benchmark, **options)
    return drop_documents(docs, scores.where("contaminated"))
