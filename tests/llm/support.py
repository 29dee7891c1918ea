"""Small synthetic corpora and helpers for testing the text operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support import frame

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "no break space \x1c\x85 ÉTÉ été İ ǅ 😀 <|endoftext|> é",
    "a line\na line\n\n \n \na line\r\nnul\x00byte",
]


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words):
    """Generate random sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to", "in", "is", "that", "with"])
            if rng.random() < 0.25
            else "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        w + "." * (rng.random() < 0.1 or i == n_words) for i, w in enumerate(words, 1)
    )


def documents(spark, texts, *extra_names):
    """Build a three-partition DataFrame from texts or ``(doc_id, text)`` rows.

    Each of ``extra_names`` adds a literal column, for testing column name collisions.
    """
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    extra_columns = {name: F.lit("mine") for name in extra_names}
    return frame(spark, TEXTS_SCHEMA, rows).repartition(3).withColumns(extra_columns)


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))
