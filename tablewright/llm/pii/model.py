"""Train a classifier for candidate PII spans on labelled texts."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, xxhash64

from tablewright.llm.logistic import fit_logistic, sigmoid
from tablewright.llm.pii.boosting import Split, fit_trees, predict, to_sql
from tablewright.llm.pii.candidates import FEATURES, KINDS, with_candidates
from tablewright.llm.tables import sanitize_text

# Minimum intersection over union with a labelled span of the same kind for a candidate to count as positive.
MIN_OVERLAP = 0.8
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, Platt scaling parameters (`slope`, `shift`) for their margin, and a score threshold per kind."""

    trees: tuple[Split | float, ...]
    slope: float
    shift: float
    thresholds: dict[str, float]

    def score_sql(self, features: str) -> str:
        """Build SQL that computes the calibrated probability from the `features` array."""
        margin = " + ".join(to_sql(tree, features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.shift!r}D)))"

    def threshold_sql(self, kind: str) -> str:
        """Build SQL that looks up the threshold for `kind`, or null if it had no positive training examples."""
        when_clauses = " ".join(
            f"WHEN '{name}' THEN double({self.thresholds.get(name, 'NULL')})"
            for name in KINDS
        )
        return f"CASE {kind} {when_clauses} END"


def _select_threshold(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest held-out cost, breaking ties by distance to the Bayes-optimal threshold."""
    thresholds = np.arange(5, 100, 5) / 100
    predictions = scores >= thresholds[:, None]
    costs = predictions @ negatives + miss_cost * (~predictions @ positives)
    return float(
        thresholds[np.lexsort((np.abs(thresholds - 1 / (1 + miss_cost)), costs))[0]]
    )


def fit_span_model(
    labelled_df: DataFrame,
    n_trees: int = 40,
    depth: int = 5,
    miss_cost: float = 1.5,
    max_examples: int = 100_000,
) -> SpanModel:
    """Fit a model on `text` and `spans`, an array of PII labels with `kind`, `start` and exclusive `end`.

    Candidates are generated, featurized and counted in Spark. The trees train on a hash-based sample of at most
    `max_examples` distinct feature vectors. A quarter of the texts are held out to calibrate scores and select each
    kind's threshold, with one false negative costing `miss_cost` false positives. Null texts and null spans are treated
    as empty. Kinds without positive labels get no threshold, so a model fit on an empty table finds only `certain` spans.
    """
    intersection = "least(c.end, s.end) - greatest(c.start, s.start)"
    union = "greatest(c.end, s.end) - least(c.start, s.start)"
    label_expr = f"exists(spans, s -> s.kind = c.kind AND {intersection} >= {MIN_OVERLAP} * ({union})) AS hit"
    held_out_expr = f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) = 0 AS held_out"
    candidates_df = with_candidates(labelled_df.select(sanitize_text(), "spans"))
    candidates_df = candidates_df.selectExpr(
        held_out_expr, "spans", "explode_outer(candidates) AS c"
    )
    examples_df = candidates_df.selectExpr(
        "held_out", "c.kind", "c.features", label_expr
    )
    counts_df = (
        examples_df.groupBy("held_out", "kind", "features")
        .agg(count_if("hit"), count("*"))
        .dropna()
    )
    rows = (
        counts_df.orderBy(xxhash64("held_out", "features"))
        .limit(max_examples)
        .collect()
    )
    held_out, kinds, features, positives, totals = (
        np.array([row[i] for row in rows]) for i in range(5)
    )
    held_out, features, negatives = (
        held_out.astype(bool),
        features.astype(int).reshape(-1, len(FEATURES)),
        totals - positives,
    )

    trees = fit_trees(
        features[~held_out], positives[~held_out], negatives[~held_out], n_trees, depth
    )
    margins = sum(predict(tree, features) for tree in trees)
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    slope, shift = fit_logistic(
        design_matrix[held_out], positives[held_out], negatives[held_out], penalty=1.0
    ).tolist()
    scores = sigmoid(slope * margins + shift)
    thresholds = {}
    for kind in set(kinds[positives > 0].tolist()):
        kind_mask = held_out & (kinds == kind)
        thresholds[kind] = _select_threshold(
            scores[kind_mask], positives[kind_mask], negatives[kind_mask], miss_cost
        )
    return SpanModel(trees, slope, shift, thresholds)
