import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import bloom
from tablewright.llm.arrays import mix64
from tablewright.llm.jobs import likelihood_report
from tablewright.llm.ngram_model import fit_ngram_model, score_texts
from tests.llm.support import collect_by_id, make_corpus, random_prose, words_of
from tests.support import assert_rows


def tokenize(text):
    return [*words_of(text), None]


def build_reference_model(training_texts, order):
    """Return a scorer for the same quantised, interpolated model, backed by a dict instead of a Bloom filter."""
    padded = [[None, *tokenize(text)] for text in training_texts]
    counts = Counter(
        tuple(tokens[end - n : end])
        for tokens in padded
        for n in range(1, order + 1)
        for end in range(max(n, 2), len(tokens) + 1)
    )
    total_tokens = sum(len(tokens) - 1 for tokens in padded)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def get_quantised_count(ngram):
        return (
            1.5 * 2 ** int(math.log2(counts[tuple(ngram)])) - 0.5
            if tuple(ngram) in counts
            else 0
        )

    def score(text):
        tokens, log_prob = [None, *tokenize(text)], 0
        for end in range(2, len(tokens) + 1):
            prob = (get_quantised_count(tokens[end - 1 : end]) + 0.1) / (
                total_tokens + 0.1 * (vocab_size + 1)
            )
            for n in range(2, min(order, end) + 1):
                if context_count := get_quantised_count(tokens[end - n : end - 1]):
                    prob = (
                        0.3 * get_quantised_count(tokens[end - n : end]) / context_count
                        + 0.7 * prob
                    )
            log_prob += math.log10(prob)
        return log_prob

    return score


def test_report_matches_exact_unigrams_and_approximates_reference_model(
    spark, data_dir, texts
):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    score = build_reference_model(training_texts, 2)
    rows = collect_by_id(likelihood_report(spark, data_dir))
    total_tokens = counts.total()
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert rows[doc_id][1:6] == (
            doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total_tokens,
            pytest.approx(unigram_score),
        )
    relative_errors = [
        abs(rows[doc_id].score / score(texts[doc_id]) - 1) for doc_id in held_out_ids
    ]
    assert np.mean(relative_errors) < 0.01


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_scoring_match_reference_with_large_bloom_filter(
    spark, order
):
    training_texts = [
        "the cat sat on the mat",
        "The cat sat\ton the hat",
        "the cat sat on the mat",
        None,
        random_prose(1, 400),
    ]
    model = fit_ngram_model(
        make_corpus(spark, training_texts), order, bits_per_entry=400
    )
    score = build_reference_model(training_texts, order)
    rows = [
        (1, "the cat sat"),
        (1, "the cat sat"),
        (2, "sat the new É"),
        (3, None),
        (None, ""),
        (4, "the cat " * 100_000),
    ]
    for broadcast_limit in (0, 1 << 30):
        scored_df = score_texts(
            make_corpus(spark, rows), model, max_broadcast_bytes=broadcast_limit
        ).select("doc_id", "n_tokens", "score")
        assert_rows(
            scored_df,
            [(doc_id, len(tokenize(text)), score(text)) for doc_id, text in rows],
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    bitset = np.zeros(20_000 * 12 // 64, np.uint64)
    bloom.add(bitset, keys[:20_000])
    assert (
        bloom.contains(bitset, keys[:20_000]).all()
        and bloom.contains(bitset, keys[20_000:]).mean() < 0.015
    )


def test_fit_and_score_handle_empty_input(spark):
    model = fit_ngram_model(make_corpus(spark, []))
    assert tuple(score_texts(make_corpus(spark, ["two words"]), model).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
    assert score_texts(make_corpus(spark, []), model).count() == 0
