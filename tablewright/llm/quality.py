"""Score document quality with a Bradley-Terry model.

A document's strength is a linear function of its text features, and it is preferred over another with probability
`sigmoid(strength - other strength)`. The weights are learned from preference pairs, and documents below a
corpus-wide strength quantile are filtered out.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tablewright.llm.arrays import (
    map_texts,
    find_run_starts,
    split_words,
    get_text_buffer,
)
from tablewright.llm.logistic import fit_logistic
from tablewright.llm.tables import select_with_text_hash, exclude_documents
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.series import with_running_total, split_long_series
from tablewright.runtime import materialize, materialize_table

BYTE_CLASSES = {
    "symbol": b"",
    "letter": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "space": b" \t\r",
    "line_break": b"\n",
}
WORD_RATIO_FEATURES = (
    "short_word",
    "long_word",
    "plain_word",
    "repeated_word",
    "top_word",
    "stutter",
    "repeated_pair",
)
FEATURES = (*BYTE_CLASSES, *WORD_RATIO_FEATURES, "brevity")


def _compute_features(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's word count followed by its `FEATURES`, the square roots of byte and word ratios."""
    n_texts = len(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = get_text_buffer(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    byte_ratios = [
        byte_counts[:, byte_to_class == class_id].sum(axis=1) / sizes
        for class_id in range(len(BYTE_CLASSES))
    ]

    vocabulary, word_ids, row_ids = split_words(texts)
    vocab_size = max(len(vocabulary), 1)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)[word_ids]
    word_keys = row_ids * vocab_size + word_ids
    bigram_keys = np.sort(
        (word_keys[:-1] * vocab_size + word_ids[1:])[row_ids[:-1] == row_ids[1:]]
    )
    sorted_keys = np.sort(word_keys)
    run_starts = find_run_starts(sorted_keys)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_repeats,
        sorted_keys[run_starts] // vocab_size,
        np.diff(np.r_[run_starts, len(sorted_keys)]) - 1,
    )

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=n_texts)

    counts = {
        "short_word": count_per_text(row_ids[is_alpha & (word_lengths <= 3)]),
        "long_word": count_per_text(row_ids[word_lengths > 20]),
        "plain_word": count_per_text(row_ids[is_alpha]),
        "repeated_word": count_per_text(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] // vocab_size
        ),
        "top_word": max_repeats,
        "stutter": count_per_text(row_ids[1:][word_keys[1:] == word_keys[:-1]]),
        "repeated_pair": count_per_text(
            bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] // vocab_size**2
        ),
    }
    n_words = count_per_text(row_ids)
    word_ratios = [
        counts[name] / np.maximum(n_words, 1) for name in WORD_RATIO_FEATURES
    ]
    return [n_words, *np.sqrt([*byte_ratios, *word_ratios, 1 / (1 + n_words)])]


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words` and the full-text `FEATURES` (each in [0, 1]) for each row."""
    return map_texts(
        select_with_text_hash(docs),
        _compute_features,
        ", ".join(["n_words long", *(f"{name} double" for name in FEATURES)]),
    )


def preferences_from_labels(labels: DataFrame, n_rounds: int = 4) -> DataFrame:
    """Build pairs of a `winner` (`quality` 1) and a `loser` (`quality` 0), about `n_rounds` per labelled row.

    Each round hashes both classes into as many buckets as the minority class has rows, so the pair count grows linearly.
    """
    positive_df, negative_df = (
        labels.filter(col("quality") == value) for value in (1, 0)
    )
    n_buckets = max(
        1,
        min(
            labels.agg(
                count_if(col("quality") == 1), count_if(col("quality") == 0)
            ).first()
        ),
    )
    bucket = explode(
        array(
            *[
                pmod(xxhash64("doc_id", lit(n)), n_buckets) + n * n_buckets
                for n in range(n_rounds)
            ]
        )
    )
    winners_df = positive_df.select(col("doc_id").alias("winner"), bucket.alias("seat"))
    return winners_df.join(
        negative_df.select(col("doc_id").alias("loser"), bucket.alias("seat")), "seat"
    ).drop("seat")


def fit_weights(
    features_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 0.005,
) -> dict[str, float]:
    """Fit weights that minimise logistic loss on winner-minus-loser features from `extract_text_features`.

    At most `max_pairs` preferences are sampled by a hash of their ids. Pairs with an unknown or null id are
    ignored. If there are no pairs, all weights are 0 and all documents tie.
    """
    sort_keys = [xxhash64("winner", "loser"), "winner", "loser"]
    sampled_df = (
        preferences_df.select("winner", "loser")
        .dropna()
        .orderBy(*sort_keys)
        .limit(max_pairs)
    )
    vectors_df = features_df.select("doc_id", array(*FEATURES))
    pairs_df = sampled_df.join(vectors_df.toDF("winner", "better"), "winner").join(
        vectors_df.toDF("loser", "worse"), "loser"
    )
    diffs_df = pairs_df.withColumn(
        "gap", zip_with("better", "worse", lambda winner, loser: winner - loser)
    )
    sample = (
        diffs_df.orderBy(*sort_keys, "gap").limit(max_pairs).select("gap").toArrow()
    )
    diffs = pc.list_flatten(sample["gap"]).to_numpy().reshape(-1, len(FEATURES))
    return dict(
        zip(
            FEATURES,
            fit_logistic(
                diffs, np.ones(len(diffs)), np.zeros(len(diffs)), penalty
            ).tolist(),
        )
    )


def compute_strengths(features_df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Replace the feature columns with their weighted sum, `strength`, which is null for texts without words."""
    strength = sum(col(name) * weight for name, weight in weights.items())
    return features_df.withColumn("strength", when(col("n_words") > 0, strength)).drop(
        "n_words", *FEATURES
    )


def strength_quantile(strengths_df: DataFrame, quantile: float) -> float:
    """Return the exact `quantile` of the non-null strengths, as the midpoint between two adjacent values."""
    n_rows = strengths_df.filter(col("strength").isNotNull()).count()
    n_below = round(quantile * n_rows)
    if n_below in (0, n_rows):
        return np.inf if n_below else -np.inf
    return (
        exact_quantiles(
            strengths_df, "strength", {"cut": (n_below - 0.5) / (n_rows - 1)}
        )
        .first()
        .cut
    )


def find_strength_threshold(labelled_df: DataFrame) -> float:
    """Return the midpoint between strengths that misclassifies the fewest `quality` labels, taking the lowest on ties.

    Returns negative infinity if no threshold does better than keeping every row.
    """
    deltas_df = materialize(
        labelled_df.groupBy("strength").agg(F.sum(2 * col("quality") - 1).alias("step"))
    )
    errors_df = with_running_total(
        *split_long_series(deltas_df, [], ["strength"]), "step", "added_errors"
    )
    lower = (
        errors_df.filter("added_errors < 0")
        .agg(F.min(struct("added_errors", "strength"))["strength"])
        .first()[0]
    )
    upper = (
        deltas_df.filter(col("strength") > lit(lower)).agg(F.min("strength")).first()[0]
    )
    return -np.inf if upper is None else (lower + upper) / 2


def apply_quantile_threshold(
    strengths_df: DataFrame, drop_fraction: float
) -> DataFrame:
    """Add `score`, the probability of outranking a document at the `drop_fraction` quantile, and the `kept` flag."""
    margin = col("strength") - strength_quantile(strengths_df, drop_fraction)
    scored_df = strengths_df.withColumn(
        "score", coalesce(1 / (1 + exp(-margin)), lit(0.0))
    )
    return scored_df.withColumn("kept", col("score") >= 0.5)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_fraction: float | None = None,
    max_pairs: int = 50_000,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `strength`, `score` in [0, 1] and `kept` (`score >= 0.5`) for each row.

    `labels` has `doc_id` and `quality` (1 or 0); other values, nulls and unknown ids are ignored. Training uses at
    most `max_pairs` preferences. The lowest-scoring `drop_fraction` of all documents is not kept. Since labelled
    rows may not be representative, the default is estimated as the fraction of the corpus that falls below the
    threshold `find_strength_threshold` selects on the labelled rows.

    Identical texts get the same score, and rows tied with the quantile are kept. Null texts and texts without words
    score 0. If either label class is missing, all other texts are kept. Each input row produces one output row
    regardless of id. Other columns are ignored.
    """
    features_df = materialize_table(extract_text_features(docs))
    valid_labels_df = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    labelled_df = materialize(
        features_df.filter("n_words > 0").join(valid_labels_df, "doc_id")
    )
    weights = fit_weights(labelled_df, preferences_from_labels(labelled_df), max_pairs)
    strengths_df = compute_strengths(features_df, weights)
    if drop_fraction is None:
        is_below_threshold = col("strength") < find_strength_threshold(
            compute_strengths(labelled_df, weights)
        )
        drop_fraction = (
            strengths_df.agg(avg(is_below_threshold.cast("int"))).first()[0] or 0.0
        )
    return apply_quantile_threshold(strengths_df, drop_fraction)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, drop_fraction: float | None = None
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all columns. Duplicate rows are kept or dropped together."""
    return exclude_documents(
        docs, score_quality(docs, labels, drop_fraction).filter("NOT kept")
    )
