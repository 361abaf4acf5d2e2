"""Regex generators for candidate PII spans, and the format and context features of each candidate.

Patterns use possessive quantifiers and match only from token boundaries to avoid backtracking on long texts.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.llm.pii.expressions import (
    let,
    matches,
    keep_chars,
    passes_luhn,
    prefix_scan,
)

CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """Matches `pattern` in texts that satisfy the `gate` predicate. A `value` satisfying `certain` skips the model."""

    kind: str
    pattern: str
    gate: str = "has_digit"
    certain: str = "false"


_N_DIGITS = f"length({keep_chars('value', '0-9')})"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Place|Way"
)
_TITLES = "Dear|Hello|Hi|Mr|Mrs|Ms|Dr|Prof|Patient|Contact|Customer|Signed"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        gate="contains(text, '@')",
        certain="true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain=matches("value", rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        certain=f"{_N_DIGITS} >= 14 AND {passes_luhn('value')}",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", certain=f"{_N_DIGITS} BETWEEN 10 AND 15"
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.-])[\w.-]++{_AT}[\w-]++(?:{_DOT}[A-Za-z][\w-]*+){{1,4}}",
        gate=" OR ".join(
            f"contains(text, '{marker}')"
            for marker in (" dot ", "at]", "at)", "at}", " @ ")
        ),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        gate="contains(text, ':')",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w.-])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
    ),
    CandidateGenerator("national_id", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
    ),
    CandidateGenerator(
        "address", rf"\b[0-9]{{1,5}}(?: [A-Z][a-z]++){{1,3}}? (?:{_STREET_SUFFIXES})\b"
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+"),
    CandidateGenerator(
        "secret",
        r"(?<=[=:]|[=:] |[=:][\x22\x27]|[=:] [\x22\x27])[^\s\x22\x27=:,;]{6,}+",
        gate="contains(text, '=') OR contains(text, ':')",
    ),
    CandidateGenerator(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}) )\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++",
        gate="true",
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Keywords that suggest a span's kind when they appear shortly before it.
CONTEXT_KEYWORDS = {
    "contact": r"call|phone|tel|mobile|cell|fax|dial|e-?mail|mail|write|reach",
    "payment": r"card|visa|mastercard|amex|account|iban|pay|paid|charge|transfer",
    "identity": r"ssn|social security|tax id|passport|national id",
    "secret": r"password|passwd|pwd|secret|token|key|bearer|credential",
    "birth": r"born|birth|birthday|dob",
    "home": r"lives?|home|address|ship|deliver",
    "network": r"ip|ipv6|host|client|login|logged",
    "harmless": r"order|invoice|isbn|sku|serial|part|tracking|version|build|commit|sha[0-9]*|md5|checksum|total|ticket",
}
_UNITS = "kg|km|ms|mb|gb|bytes|units|items|people|points|dollars|euros|usd|eur"
_NAME_PREFIXES = f"{_TITLES.lower()}|name is|name|i am|regards|sincerely|signed by"

FEATURES = {
    **{
        f"generator_{index}": f"c.generator = {index}"
        for index in range(len(GENERATORS))
    },
    "certain": "c.certain",
    "length": "least(length(c.value), 48)",
    "digits": f"least(length({keep_chars('c.value', '0-9')}), 24)",
    "separators": f"least(length({keep_chars('c.value', ' .:/-')}), 8)",
    "has_capital": matches("c.value", "[A-Z]"),
    "has_small_letter": matches("c.value", "[a-z]"),
    "has_bracket": matches("c.value", r"[\[({]| dot "),
    "hexadecimal": matches("c.value", "^[0-9a-f-]++$"),
    "key_prefix": matches(
        "c.value", "^(?:AKIA|ASIA|gh[pos]_|sk[-_]|xox[bp]-|AIza|eyJ)"
    ),
    "card_prefix": matches("c.value", "^[2-6]"),
    "luhn": passes_luhn("c.value"),
    **{
        f"after_{name}": matches("c.before", f"(?<![a-z])(?:{words})(?![a-z])")
        for name, words in CONTEXT_KEYWORDS.items()
    },
    "introduced": matches("c.before", rf"\b(?:{_NAME_PREFIXES})[.:,]?\s$"),
    "amount": matches("c.before", "(?:[$€£]|[0-9][.,]) ?$")
    + " OR "
    + matches("c.after", rf"^ ?(?:{_UNITS})\b"),
}


def _build_candidates_sql(index: int, generator: CandidateGenerator) -> str:
    """Build SQL for a generator's candidates (null if none). Offsets are prefix sums of match and gap lengths."""
    candidate_struct = f"""named_struct(
        'start', ends[i] - length(value), 'end', ends[i], 'kind', '{generator.kind}', 'generator', {index},
        'certain', {generator.certain}, 'value', value,
        'before', lower(right(gaps[i], {CONTEXT_CHARS})), 'after', lower(left(gaps[i + 1], {CONTEXT_CHARS})))"""
    expr = let(
        "ends",
        prefix_scan("steps", "{} + {}"),
        f"transform(found, (value, i) -> {candidate_struct})",
    )
    expr = let(
        "steps", "transform(found, (value, i) -> length(gaps[i]) + length(value))", expr
    )
    expr = let("gaps", f"split(text, r'{generator.pattern}')", expr)
    matches_expr = f"regexp_extract_all(text, r'{generator.pattern}', 0)"
    expr = let("found", matches_expr, f"if(size(found) > 0, {expr}, NULL)")
    return f"if({generator.gate}, {expr}, NULL)"


def with_candidates(df: DataFrame) -> DataFrame:
    """Add a `candidates` column of possibly overlapping spans with integer `FEATURES`. `text` must be non-null."""
    generator_exprs = ", ".join(
        _build_candidates_sql(index, generator)
        for index, generator in enumerate(GENERATORS)
    )
    candidates_expr = let(
        "has_digit",
        matches("text", "[0-9]"),
        f"flatten(array_compact(array({generator_exprs})))",
    )
    feature_exprs = ", ".join(f"int({feature})" for feature in FEATURES.values())
    candidate_struct = (
        f"struct(c.start, c.end, c.kind, c.certain, array({feature_exprs}) AS features)"
    )
    return df.selectExpr(
        "*", f"transform({candidates_expr}, c -> {candidate_struct}) AS candidates"
    )
