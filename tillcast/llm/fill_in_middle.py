"""Apply the fill-in-the-middle (FIM) transform so that a left-to-right model learns infilling.

Each text is split at two unit boundaries into prefix, middle and suffix, and the middle is moved to
the end (Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022). Units
come from a single full match of ``(unit)*``: the ``regex`` library captures every repetition of a
group, so the end offsets give both the unit count and the two split points.

All random choices derive from a hash of the document id, so results are deterministic across
partitionings and retries. There is no shuffle, and the Python UDF returns only three integers per text.
"""

from dataclasses import dataclass
from itertools import product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

PLAIN = "plain"
PARTS = ("prefix", "middle", "suffix")
# Order of the parts in each FIM format.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_SPLIT_POINTS_TYPE = pa.struct(
    dict.fromkeys(["n_units", "prefix_chars", "middle_chars"], pa.int64())
)


@dataclass(frozen=True)
class InfillingSettings:
    """Settings for splitting documents and inserting sentinels.

    Attributes:
        unit: A regex that matches at least one character at any position in a text. By default a
            unit is a run of ASCII letters, or any other single character.
        seed: Random seed. Change it to get different splits, e.g. for each epoch.
        cut_percent: Percentage of documents to split. The rest stay plain.
        suffix_first_percent: Percentage of split documents that put the suffix first.
        sentinels: Markers inserted before the prefix, middle and suffix.
    """

    unit: str = "[A-Za-z]+|[^A-Za-z]"
    seed: int = 1
    cut_percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if regex.fullmatch(self.unit, ""):
            raise ValueError("A unit must not be empty")
        overlaps = [
            (left in right and left != right)
            or any(right.startswith(left[offset:]) for offset in range(1, len(left)))
            for left, right in product(self.sentinels, repeat=2)
        ]
        if len(set(self.sentinels)) != len(PARTS) or any(overlaps):
            raise ValueError(
                "Need three sentinels that cannot overlap each other or themselves"
            )

    def sentinel(self, part: str) -> str:
        """Return the sentinel that precedes ``part``."""
        return self.sentinels[PARTS.index(part)]


def _choose_split_points(
    unit: str, text_col: str, first_draw_col: str, second_draw_col: str
) -> Column:
    # Use a possessive quantifier so that long texts do not accumulate backtracking state.
    units_pattern = regex.compile(f"({unit})*+")

    def compute_split(
        text: str, first_draw: int, second_draw: int
    ) -> tuple[int, int, int]:
        if not (match := units_pattern.fullmatch(text, concurrent=False)):
            raise ValueError(f"The units {unit!r} do not cover a whole text")
        ends = match.ends(1)
        boundaries = sorted(
            (first_draw % (len(ends) + 1), second_draw % (len(ends) + 1))
        )
        prefix_end, middle_end = (
            ends[n_units - 1] if n_units else 0 for n_units in boundaries
        )
        return len(ends), prefix_end, middle_end - prefix_end

    def compute_batch_splits(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = (
            first_draws.fill_null(0).to_pylist(),
            second_draws.fill_null(0).to_pylist(),
        )
        return pa.array(
            list(map(compute_split, (text.as_py() for text in texts), *draws)),
            _SPLIT_POINTS_TYPE,
        )

    return F.arrow_udf(compute_batch_splits, from_arrow_type(_SPLIT_POINTS_TYPE))(
        text_col, first_draw_col, second_draw_col
    )


def fill_in_middle(
    docs: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Apply the FIM transform to the full ``text`` of each document.

    Returns:
        One row per input row: ``doc_id``, ``n_units``, ``form`` (psm, spm or plain),
        ``prefix_chars`` and ``middle_chars`` (code points; null if plain), and the ``output``.

    Null text is treated as empty. Documents stay plain if they are empty, contain a sentinel or have
    a null id. If the split points coincide, the middle is empty. Duplicate rows are preserved and
    split identically. Other columns are dropped, regardless of name. Empty input returns no rows.
    """
    digest = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")), 256
    )
    draws = {
        name: F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")
        for index, name in enumerate(["one_cut", "other_cut", "whether", "which_form"])
    }
    text = F.col("text")
    should_split = (text != "") & (F.col("whether") % 100 < settings.cut_percent)
    for sentinel in settings.sentinels:
        should_split &= ~text.contains(sentinel)
    suffix_first = F.col("which_form") % 100 < settings.suffix_first_percent
    form = (
        F.when(should_split & suffix_first, "spm")
        .when(should_split, "psm")
        .otherwise(PLAIN)
    )

    n_prefix, n_middle = (F.col(f"cuts.{part}_chars").cast("int") for part in PARTS[:2])
    parts = {
        "prefix": F.left(text, n_prefix),
        "middle": F.substr(text, n_prefix + 1, n_middle),
        "suffix": F.substr(text, n_prefix + n_middle + 1),
    }
    output = F.when(F.col("form") == PLAIN, text)
    for name, order in FORMS.items():
        pieces = [
            piece
            for part in order
            for piece in (F.lit(settings.sentinel(part)), parts[part])
        ]
        output = output.when(F.col("form") == name, F.concat(*pieces))
    length_columns = [
        F.when(F.col("form") != PLAIN, F.col("cuts")[name]).alias(name)
        for name in _SPLIT_POINTS_TYPE.names[1:]
    ]
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumns(draws)
        .withColumns(
            {
                "cuts": _choose_split_points(
                    settings.unit, "text", "one_cut", "other_cut"
                ),
                "form": form,
            }
        )
        .select(
            "doc_id", "cuts.n_units", "form", *length_columns, output.alias("output")
        )
    )


def extract_parts(
    output: Column, form: str, settings: InfillingSettings = InfillingSettings()
) -> dict[str, Column]:
    """Extract the prefix, middle and suffix from an ``output`` in one of the ``FORMS``."""
    sentinels = [settings.sentinel(part) for part in FORMS[form]]
    tails = [F.substring_index(output, sentinel, -1) for sentinel in sentinels]
    leading_parts = [
        F.substring_index(tail, sentinel, 1)
        for tail, sentinel in zip(tails, sentinels[1:])
    ]
    return dict(zip(FORMS[form], [*leading_parts, tails[-1]]))


def restore_text(
    output: Column, form: Column, settings: InfillingSettings = InfillingSettings()
) -> Column:
    """Reconstruct the original text from an ``output`` of :func:`fill_in_middle`.

    Also works with a model-generated middle. Returns null for an unknown ``form``.
    """
    restored = F.when(form == PLAIN, output)
    for name in FORMS:
        parts = extract_parts(output, name, settings)
        restored = restored.when(
            form == name, F.concat(*[parts[part] for part in PARTS])
        )
    return restored
