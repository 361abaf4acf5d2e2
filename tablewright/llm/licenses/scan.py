"""Detect license statements in text: prefilter rules by keyword, apply the remaining rules, then resolve overlaps."""

import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_sort,
    array_union,
    least,
    lit,
    zeroifnull,
)

from tablewright.llm.arrays import as_bytes, map_texts
from tablewright.llm.licenses.rules import RULES, WORDING, Rule
from tablewright.llm.tables import select_id_and_text

# Every occurrence of these phrases is reported, independently of the rule matches.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
_MATCH_SCHEMA = "label string, first_word long, n_words long"
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    code if code in _WORD_BYTES else 32 for code in range(256)
).lower()


class Detection(NamedTuple):
    """A rule match, with a zero-based word offset and a length in words."""

    label: str
    first_word: int
    n_words: int
    priority: int


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Suppress overlapping detections and return the rest, sorted by position.

    Detections are processed by descending priority, then descending length, then input order. One is dropped if it
    overlaps an accepted detection of higher priority or is fully covered by accepted detections. For example,
    "lesser general public license" suppresses "general public license".
    """
    word_priorities = bytearray(
        max(
            (detection.first_word + detection.n_words for detection in detections),
            default=0,
        )
    )
    accepted = []
    for detection in sorted(
        detections, key=lambda detection: (-detection.priority, -detection.n_words)
    ):
        span = slice(detection.first_word, detection.first_word + detection.n_words)
        if (
            0 in word_priorities[span]
            and max(word_priorities[span]) <= detection.priority
        ):
            word_priorities[span] = bytes([detection.priority]) * detection.n_words
            accepted.append(detection)
    return sorted(accepted, key=lambda detection: detection.first_word)


def _apply_rules(rules: Sequence[Rule], words: list[bytes]) -> list[Detection]:
    if not rules:
        return []
    line = b" %b " % b" ".join(words)
    space_offsets = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    return [
        Detection(
            rule.label,
            int(space_offsets.searchsorted(match.start())),
            match[0].count(b" "),
            rule.priority,
        )
        for rule in rules
        for match in re.finditer(b" (?:%b)(?= )" % rule.pattern.encode(), line)
    ]


class _Prefilter:
    """Selects the rules whose keywords all occur in a list of words, in a single pass over the list."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.needs = [set(rule.keywords.encode().split()) for rule in rules]
        self.keywords = set().union(*self.needs)
        self.by_keyword: dict[bytes, list[int]] = {}
        for index, required_keywords in enumerate(self.needs):
            self.by_keyword.setdefault(max(required_keywords, key=len), []).append(
                index
            )

    def __call__(self, words: list[bytes]) -> list[Rule]:
        present_keywords = self.keywords.intersection(words)
        rule_indices = sorted(
            index
            for keyword in present_keywords
            for index in self.by_keyword.get(keyword, ())
        )
        return [
            self.rules[index]
            for index in rule_indices
            if self.needs[index] <= present_keywords
        ]


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """Scan each row for licenses, returning `doc_id`, `n_words`, `phrases`, `detections`, `labels` and `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so line breaks and comment
    markers inside a statement are ignored. Rule matching also normalizes "licence" to "license". `phrases` and
    `detections` hold the phrase and rule matches with their positions, and `labels` their distinct, sorted labels.
    `score` is the highest detection priority, scaled so that a match on license text is 1, or 0 with no detections.

    Null text is treated as empty. Each input row produces one row regardless of its id; other columns are ignored.
    """
    rule_prefilter = _Prefilter(rules)
    phrase_prefilter = _Prefilter(
        [Rule(label, 1, phrase, re.escape(phrase)) for phrase, label in phrases.items()]
    )

    def scan_text(text: bytes) -> tuple[int, list, list]:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        phrase_matches = sorted(
            (
                detection[:3]
                for detection in _apply_rules(phrase_prefilter(words), words)
            ),
            key=lambda match: match[1],
        )
        if b"licenc" in normalized:
            words = normalized.replace(b"licenc", b"licens").split()
        return (
            len(words),
            phrase_matches,
            [
                tuple(detection)
                for detection in resolve_overlaps(
                    _apply_rules(rule_prefilter(words), words)
                )
            ],
        )

    def scan_batch(texts: pa.Array) -> list:
        return list(zip(*map(scan_text, as_bytes(texts))))

    ddl = f"n_words long, phrases array<struct<{_MATCH_SCHEMA}>>, detections array<struct<{_MATCH_SCHEMA}, priority int>>"
    labels = array_sort(array_union("phrases.label", "detections.label"))
    score = least(zeroifnull(array_max("detections.priority")) / WORDING, lit(1.0))
    return map_texts(select_id_and_text(docs), scan_batch, ddl).withColumns(
        {"labels": labels, "score": score}
    )
