"""PII detection and redaction using high-recall candidate spans, boosted-tree scoring and calibrated thresholds.

Detection and redaction are row-level Spark SQL expressions, so they need no Python worker and no shuffle.
"""

from tablewright.llm.pii.examples import seed_examples
from tablewright.llm.pii.model import SpanModel, fit_span_model
from tablewright.llm.pii.spans import find_personal_data, redact_personal_data

__all__ = [
    "SpanModel",
    "find_personal_data",
    "fit_span_model",
    "redact_personal_data",
    "seed_examples",
]
