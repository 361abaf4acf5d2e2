"""Score, filter and redact candidate PII spans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tablewright.llm.pii.candidates import with_candidates
from tablewright.llm.pii.expressions import let, prefix_scan
from tablewright.llm.pii.model import SpanModel
from tablewright.llm.tables import select_id_and_text, sanitize_text


def _with_spans(df: DataFrame, model: SpanModel) -> DataFrame:
    """Add the `spans` and `redacted` columns. `text` must be non-null."""
    score = f"if(c.certain, 1D, {model.score_sql('c.features')})"
    scored = f"transform(candidates, c -> struct(c.start, c.end, c.kind, {score} AS score, c.certain))"
    accepted = f"filter({scored}, c -> c.certain OR c.score >= {model.threshold_sql('c.kind')})"
    ordered = f"array_sort(transform({accepted}, c -> struct(c.start, -c.end, NOT c.certain, -c.score, c))).c"
    outermost = (
        "filter(ordered, (c, i) -> c.certain OR c.end > coalesce(get(reach, i - 1), 0))"
    )
    outermost = let(
        "reach",
        let("ends", "ordered.end", prefix_scan("ends", "greatest({}, {})")),
        outermost,
    )
    spans = let("ordered", ordered, f"if(size(ordered) > 1, {outermost}, ordered)")

    # Slice a character array, because taking substrings would rescan the text from the start for every span.
    gap_and_tag = "array_join(slice(characters, done + 1, s.start - done), '') || '[' || upper(s.kind) || ']'"
    segment = let(
        "done",
        "coalesce(get(reach, i - 1), 0)",
        f"if(s.start < done, '', {gap_and_tag})",
    )
    segments = f"array_join(transform(spans, (s, i) -> {segment}), '') || substr(text, array_max(reach) + 1)"
    segments = let(
        "reach",
        let("ends", "spans.end", prefix_scan("ends", "greatest({}, {})")),
        segments,
    )
    redacted = f"""if(size(spans) = 0, text, {let("characters", "split(text, '')", segments)})"""
    spans_df = with_candidates(df).selectExpr(*df.columns, f"{spans} AS spans")
    return spans_df.selectExpr("*", f"{redacted} AS redacted")


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id`, the PII `spans` found in the full text, and the `redacted` text for each row.

    Each span has `start` and exclusive `end` in code points, `kind`, `score` and `certain`. Spans are sorted by start,
    longest first. Well-formed email and IPv4 addresses, card numbers and international phone numbers are `certain`
    and always kept. Other spans must meet their kind's threshold and not be nested in another span; for identical
    offsets, the highest-scoring span is kept. Redaction replaces each group of overlapping spans with one `[KIND]`.

    Null text is treated as empty. Each input row produces one output row regardless of id. Other columns are ignored.
    """
    return _with_spans(select_id_and_text(docs), model).drop("text")


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Redact `text` as in `find_personal_data`, preserving all rows and columns. Null text stays null."""
    spans_df = _with_spans(
        docs.select(struct("*").alias("row"), sanitize_text()), model
    )
    text = when(col("row.text").isNotNull(), col("redacted"))
    return spans_df.select(
        *[
            (text if name == "text" else col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )
