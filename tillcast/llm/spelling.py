"""Character statistics for the constants in a text, computed without building the strings.

Repeating ``a = a + a`` grows a value exponentially. Constants are therefore propagated as character
counts, which are additive under concatenation, and each source character is counted only once.
"""

import math
import re
from itertools import accumulate, pairwise
from string import ascii_letters, digits
from typing import NamedTuple

from tillcast.llm.assignments import Assignment, Literal, topological_order

# Special characters that are common in passwords but rare in words.
SPECIAL_CHARS = "!@#$%^&*+/="
# A value made up only of these words, mask characters and separators is a placeholder.
PLACEHOLDER_WORDS = (
    "enter|insert|put|change|replace|your|my|the|this|me|goes|here"
    "|example|sample|placeholder|redacted|dummy|todo|none|null|true|false|string"
    "|password|passphrase|secret|token|api|access|private|client|db|key|value"
)

_PLACEHOLDER_PATTERN = re.compile(
    rf"<[^<>]*+>|\[[\w ]*+\]|\{{++[\w .]*+\}}++|%[a-z_()]*+%?|(?:{PLACEHOLDER_WORDS}|[x* ._-])++",
    re.IGNORECASE,
)
_CHAR_CLASSES = str.maketrans(
    dict.fromkeys(ascii_letters, "a")
    | dict.fromkeys(digits, "0")
    | dict.fromkeys(SPECIAL_CHARS, "!")
)
_ALPHABET_SIZE = 64


class Spelling(NamedTuple):
    """Character counts for a value, stored as floats because they can grow without bound.

    Attributes:
        variety: Number of distinct characters, counted per segment and summed.
        quoted: Number of characters in literals that cannot be variable references.
        meant: Number of characters in literals that are not placeholders.
    """

    length: float = 0.0
    letters: float = 0.0
    digits: float = 0.0
    signs: float = 0.0
    spaces: float = 0.0
    variety: float = 0.0
    quoted: float = 0.0
    meant: float = 0.0

    @classmethod
    def of(cls, segment: str) -> "Spelling":
        """Count the characters in a segment, leaving ``quoted`` and ``meant`` at zero."""
        return cls(
            len(segment),
            *map(segment.translate(_CHAR_CLASSES).count, "a0! "),
            len(set(segment)),
        )

    def plus(self, other: "Spelling", factor: float = 1.0) -> "Spelling":
        """Return these counts plus ``other`` scaled by ``factor``. Use -1 to subtract."""
        return Spelling(*(left + factor * right for left, right in zip(self, other)))

    @property
    def bits(self) -> float:
        """The estimated entropy of the value, in bits."""
        return (
            self.length * math.log2(min(self.variety, _ALPHABET_SIZE))
            if self.variety > 1
            else 0.0
        )


def resolve_spellings(
    text: str, targets: list[Assignment]
) -> dict[Assignment, Spelling]:
    """Return character counts for each target's resolved value, ignoring circular references."""
    assignments = list(topological_order(targets))
    boundaries = sorted(
        {
            offset
            for target in assignments
            for literal in target.literals
            for offset in literal[:2]
        }
    )
    segment_counts = (
        Spelling.of(text[start:end]) for start, end in pairwise(boundaries)
    )
    prefix_sums = dict(
        zip(boundaries, accumulate(segment_counts, Spelling.plus, initial=Spelling()))
    )

    def count_chars(literal: Literal) -> Spelling:
        start, end, quoted = literal
        counts = prefix_sums[end].plus(prefix_sums[start], -1)
        return counts._replace(
            # Ignore a trailing special character, since it may just be punctuation.
            signs=counts.signs - (text[end - 1] in SPECIAL_CHARS),
            quoted=counts.length * quoted,
            meant=(
                0.0
                if _PLACEHOLDER_PATTERN.fullmatch(text, start, end)
                else counts.length
            ),
        )

    resolved = {}
    for target in assignments:
        total = Spelling()
        for part in target.parts:
            part_counts = (
                count_chars(part)
                if isinstance(part, Literal)
                else resolved.get(part, Spelling())
            )
            total = total.plus(part_counts)
        resolved[target] = total
    return resolved
