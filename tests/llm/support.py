"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from tablewright.runtime import create_local_df

# Column names the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = "score kept root row spans block shard text_hash rank labels quality ids key count redacted".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(spark, rows, partitions: int = 3):
    """Build a corpus DataFrame from texts (numbered from 0) or (id, text) pairs, adding CONFLICTING_COLUMNS."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs_df = create_local_df(spark, pairs, "doc_id long, text string").repartition(
        partitions
    )
    return docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words with a negligible chance of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(n_words)
    ]


def random_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words mixed with stop words."""
    rng = random.Random(seed)
    words = [
        rng.choice(["the", "of", "a", "and", "in"]) if rng.random() < 0.4 else w
        for w in random_words(seed, n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )
