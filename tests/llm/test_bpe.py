import hashlib
import random

import pytest
import tiktoken

from tablewright.llm import bpe
from tablewright.llm.jobs import load_default_vocabulary, token_report
from tablewright.runtime import create_local_df
from tests.llm.support import make_corpus, random_prose
from tests.support import assert_rows, get_final_plan


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_sample_corpus_tokens_match_tiktoken(spark, data_dir, texts, expected_ids):
    def compute_count_and_digests(ids, text):
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    assert_rows(
        token_report(spark, data_dir),
        [
            (doc_id, *compute_count_and_digests(expected_ids(text), text))
            for doc_id, text in texts.items()
        ],
    )


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(2)
    fragments = [
        *"ab Z9²'\n\t\r\0\x1c\x85\xa0 ﻿́ßж中😀.-",
        "'s",
        "'LL",
        "  ",
        "<|endoftext|>",
    ]
    rows = [(100 + i, "".join(rng.choices(fragments, k=40))) for i in range(300)]
    rows += [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
    ]
    rows += [(4, "ab" * 10_000), (5, " " * 5000 + "x"), (6, random_prose(1, 100_000))]
    decoded_df = bpe.decode(
        bpe.encode(make_corpus(spark, rows), vocabulary), vocabulary
    )
    assert_rows(
        decoded_df,
        [(doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows],
    )


def test_each_distinct_word_is_merged_once_and_positions_are_not_shuffled(
    spark, vocabulary, monkeypatch
):
    merge_count = spark.sparkContext.accumulator(0)
    merge_word = bpe.merge_word

    def merge_word_spy(word, ranks):
        merge_count.add(1)
        return merge_word(word, ranks)

    monkeypatch.setattr(bpe, "merge_word", merge_word_spy)
    plan = get_final_plan(
        bpe.encode(
            make_corpus(spark, ["one two two three"] * 60, partitions=6), vocabulary
        )
    )
    assert merge_count.value == 3
    assert (
        "Bucketed: true" in plan and plan.count("Exchange hashpartitioning(block") == 1
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    ids_df = create_local_df(
        spark,
        enumerate([[token_id, token_id], [], None, [token_id, None], [-5]]),
        "n int, ids array<int>",
    )
    decoded_rows = (
        bpe.decode(ids_df.selectExpr("*", "1 AS decoded"), vocabulary)
        .orderBy("n")
        .collect()
    )
    assert [row.decoded for row in decoded_rows] == [b"aa", b"", None, None, None]


def test_encode_handles_empty_tables_and_texts(spark, vocabulary):
    assert bpe.encode(make_corpus(spark, []), vocabulary).count() == 0
    assert_rows(
        bpe.encode(make_corpus(spark, [None, ""]), vocabulary), [(0, []), (1, [])]
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
