"""Canonical text templates: numbers, units and names become typed placeholders, with their values stored alongside."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    hash_strings,
    mix64,
    split_words,
    get_text_buffer,
    hash_windows,
)

LITERAL, NUMBER, UNIT, NAME = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, area, mass, volume, time, money, temperature, energy and data. Plurals also match.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile acre
    hectare milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro yen rupee peso percent degree celsius fahrenheit kelvin
    watt kilowatt volt joule calorie byte kilobyte megabyte gigabyte
""".split()
# Treated as units only when they directly follow a number.
UNIT_SYMBOLS = """
    mm cm m km ft yd mi mph kph mg g kg oz lb lbs ml l gal ms s sec min h hr hrs usd eur gbp c f k w kw kwh v j kcal
    kb mb gb tb
""".split()
# Words that commonly start a sentence or question. They are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a after all an and are as assume at before but by calculate can compute consider determine did do does during each
    every explain find for from given he her his how i if in is it its let my no of on our she since so solve some
    suppose that the their then there these they this those to was we were what when where which while who why will
    with you your
""".split()
# Substituting a name can change the pronouns, so each group is normalized to a single token.
PRONOUNS = (["he", "she"], ["him", "his", "her", "hers"], ["himself", "herself"])


class Template(NamedTuple):
    """Parallel token arrays for a batch of texts, in order: row index, word or placeholder hash, and slot value.

    Values are also hashes: odd for names, even for numbers and units, and 0 for literal words.
    """

    rows: np.ndarray
    symbols: np.ndarray
    values: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash key and start index of every window of `width` tokens."""
        return hash_windows(self.symbols, self.rows, width)

    def slots(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the slot values of the windows that begin at `starts`, with 0 for literal words."""
        return self.values[starts[:, None] + np.arange(width)].view(np.int64)


def _pretokenize(texts: pa.Array) -> pa.Array:
    """Replace non-alphanumerics with spaces, and pad each number and each Han or kana character with spaces."""
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    texts = pc.replace_substring_regex(
        texts, r"[0-9]+|[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    translation_table = bytes(
        code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
    )
    data, offsets = get_text_buffer(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation_table)),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def build_templates(texts: pa.Array) -> Iterator[Template]:
    """Yield three templates, ignoring case and punctuation: literal, numbers and units masked, and names masked too.

    The first matches copies of mostly numeric items, whose masked templates would match any table. Names are detected
    by capitalisation, so the second is needed to match variants with different casing.
    """
    vocabulary, word_ids, row_ids = split_words(_pretokenize(texts))
    casefolded = pc.utf8_lower(
        pc.utf8_upper(pc.replace_substring(vocabulary, "ß", "ss"))
    )

    def to_mask(flags: pa.Array) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False)

    def is_in(words: list[str]) -> np.ndarray:
        return to_mask(pc.is_in(casefolded, pa.array(words, casefolded.type)))

    is_unit = is_in([*UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)])
    is_number = to_mask(pc.utf8_is_numeric(vocabulary)) | is_in(NUMBER_WORDS)
    is_name = to_mask(
        pc.utf8_is_title(pc.utf8_slice_codeunits(vocabulary, 0, 2))
    ) & ~is_in(SENTENCE_STARTERS)
    hashes = hash_strings(casefolded)
    hashes[is_unit] = hash_strings(pc.utf8_rtrim(casefolded.filter(is_unit), "es"))
    for forms in PRONOUNS:
        hashes[is_in(forms)] = hash_strings(pa.array(forms[:1]))
    token_types = np.select(
        [is_number, is_unit, is_name], [NUMBER, UNIT, NAME], LITERAL
    ).astype(np.uint8)[word_ids]
    hashes = hashes[word_ids]
    same_text = row_ids[1:] == row_ids[:-1]
    token_types[1:][
        is_in(UNIT_SYMBOLS)[word_ids[1:]] & (token_types[:-1] == NUMBER) & same_text
    ] = UNIT

    yield Template(row_ids, hashes, np.zeros_like(hashes))
    placeholders = mix64(np.arange(1, 5, dtype=np.uint64))
    for variant_types in (
        np.where(token_types == NAME, LITERAL, token_types),
        token_types,
    ):
        # Merge adjacent placeholders of the same type, so "1,250.50" and "Mary Ann" each fill one slot.
        is_continuation = (
            (variant_types[1:] != LITERAL)
            & (variant_types[1:] == variant_types[:-1])
            & same_text
        )
        starts = np.flatnonzero(np.r_[True, ~is_continuation][: len(variant_types)])
        run_types = variant_types[starts]
        last_word_hashes = hashes[np.r_[starts, len(variant_types)][1:] - 1]
        # Identify a name by its last word, because any preceding capitalised word is merged into it.
        values = np.where(
            run_types == NAME,
            last_word_hashes | 1,
            np.add.reduceat(hashes, starts) << 1,
        )
        is_literal = run_types == LITERAL
        yield Template(
            row_ids[starts],
            np.where(is_literal, values, placeholders[run_types]),
            np.where(is_literal, 0, values),
        )
