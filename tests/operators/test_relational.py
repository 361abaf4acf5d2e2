"""Tests for join, ranking, split, dictionary and reshape operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, xxhash64

from tablewright.operators import dictionaries, joins, ranking, reshape, splits
from tablewright.operators.series import split_long_series
from tablewright.runtime import create_local_df
from tests.support import assert_rows, collect_column, configured, get_final_plan

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


@pytest.fixture
def facts(spark):
    return create_local_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, v int"
    )


@pytest.fixture
def names(spark):
    return create_local_df(
        spark,
        [("a", "first"), ("c", "third"), (None, "none")],
        "key string, name string",
    )


@pytest.fixture
def hot(spark):
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS v"
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: joins.with_group_aggregates(df, ["key"], n=count("*")),
        lambda df: joins.filter_groups(df, ["key"], count("*") > 1),
        lambda df: joins.semi_join(df, df, ["key"]),
        lambda df: joins.flag_key_membership(df, df, ["key"], "seen"),
    ],
)
def test_hot_key_triggers_aqe_skew_join(spark, hot, join):
    with configured(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(join(hot).agg(F.max(xxhash64("*"))))


def test_top_k_limits_groups_before_shuffle(hot):
    assert "row_number(), 2, Partial" in get_final_plan(
        ranking.top_k(hot, ["v"], 2, ["key"])
    )


def test_membership_joins_do_not_match_null_keys(facts, names):
    assert collect_column(joins.semi_join(facts, names.union(names), ["key"]), "v") == [
        1,
        2,
    ]
    assert collect_column(joins.anti_join(facts, names, ["key"]), "v") == [3, 4]
    assert collect_column(
        joins.flag_key_membership(facts, names, ["key"], "named"), "named", "v"
    ) == [True, True, False, False]


def test_null_keys_form_separate_group(facts):
    assert collect_column(
        joins.with_group_aggregates(facts, ["key"], total=F.sum("v")), "total", "v"
    ) == [3, 3, 3, 4]
    assert (
        collect_column(
            joins.with_group_aggregates(facts, [], total=F.sum("v")), "total"
        )
        == [10] * 4
    )
    assert collect_column(
        joins.filter_groups(facts, ["key"], count("*") == 1), "v"
    ) == [3, 4]


def test_inner_join_suffixes_overlapping_columns(facts):
    joined_df = joins.inner_join(facts.filter("v > 1"), facts.filter("v <> 2"), ["key"])
    assert joined_df.columns == ["key", "v_left", "v_right"]
    assert_rows(joined_df, [("a", 2, 1), ("b", 3, 3)])


def test_outer_joins(facts, names):
    assert collect_column(joins.natural_right_join(names, facts), "name", "v") == [
        "first",
        "first",
        None,
        "none",
    ]
    assert collect_column(
        joins.natural_right_join(names, facts, null_safe=False), "name", "v"
    ) == ["first", "first", None, None]
    enriched_df = joins.join_dimensions(
        facts, (names.toDF("id", "name"), {"key": "id"})
    )
    assert collect_column(enriched_df, "name", "v") == ["first", "first", None, None]


def test_pruning_enforces_referential_integrity(spark, facts, names):
    pruned_df, dimensions = joins.prune_to_shared_keys(
        facts, {"key": names, "v": create_local_df(spark, [(2,), (3,)], "v int")}
    )
    assert_rows(pruned_df, [("a", 2)])
    assert (
        collect_column(dimensions["key"], "name"),
        collect_column(dimensions["v"], "v"),
    ) == (["first"], [2])


def test_compare_domains_reports_counts_per_key(facts, names):
    expected = [
        ("a", 2, 1, "both"),
        ("b", 1, 0, "left_only"),
        ("c", 0, 1, "right_only"),
        (None, 1, 1, "both"),
    ]
    assert_rows(joins.compare_domains(facts, names, ["key"]), expected)


def test_rank_and_slice_rows(spark, any_layout):
    df = spark.range(40).selectExpr("id * 7 % 40 AS v")
    assert collect_column(ranking.rank_rows(df, [desc("v")]), "rank", "v") == list(
        range(40, 0, -1)
    )
    assert collect_column(ranking.slice_rows(df, ["v"], 10, 3), "v") == [10, 11, 12]


def test_filter_latest_deduplicate_and_drop_most_frequent_key(facts):
    duplicated_df = facts.union(facts)
    assert collect_column(
        ranking.filter_latest_per_key(duplicated_df, ["key"], "v"), "v"
    ) == [2, 2, 3, 3, 4, 4]
    assert collect_column(
        ranking.filter_latest_per_key(facts, ["key"], "v", earliest=True), "v"
    ) == [1, 3, 4]
    assert collect_column(
        ranking.deduplicate_by_key(duplicated_df, ["key"], "v"), "v"
    ) == [2, 3, 4]
    assert collect_column(
        ranking.drop_most_frequent_key(facts.filter("v > 1"), "key"), "v"
    ) == [3, 4]
    assert collect_column(
        ranking.drop_most_frequent_key(facts.filter("key IS NULL"), "key"), "v"
    ) == [4]


def test_random_split_is_stable_after_repartition(spark):
    df = spark.range(5_000)
    original, repartitioned = (
        collect_column(splits.split_random(input_df, 0.8, 7), "split", "id")
        for input_df in (df, df.repartition(3))
    )
    assert original == repartitioned and original.count("test") == pytest.approx(
        1_000, abs=100
    )


def test_splits_by_time_position_and_group(spark, any_layout):
    df = create_local_df(
        spark, enumerate([1, 1, 1, 1, 1, 2, 3, 4, 5, 5, 6]), "id int, t int"
    )
    assert collect_column(
        splits.split_by_time(df, "t", 0.8).filter(splits.TEST_FILTER), "t"
    ) == [6]
    position_split_df = splits.split_by_position(
        *split_long_series(df, [], ["id"]), 0.8
    )
    assert collect_column(position_split_df.filter(splits.TEST_FILTER), "id") == [
        8,
        9,
        10,
    ]
    assert collect_column(
        splits.split_by_group(df, ["t"], df.filter("id = 8")).filter(
            splits.TEST_FILTER
        ),
        "id",
    ) == [8, 9]


def test_canonicalize_is_non_transitive_and_uses_latest_entry(spark):
    entries_df = create_local_df(
        spark,
        [(1, "old", "stale"), (2, "old", "new"), (3, "new", "newer")],
        "entry_id int, raw string, canonical string",
    )
    df = create_local_df(
        spark, zip(["old", "new", "newer", "odd", None]), "name string"
    )
    lenient_df, raw_only_df = (
        dictionaries.build_dictionary(entries_df, accept_canonical=accept)
        for accept in (True, False)
    )
    expected_common = [("new", False), ("newer", False), ("odd", True), (None, False)]
    assert_rows(
        dictionaries.canonicalize(df, "name", lenient_df),
        [*expected_common, ("newer", False)],
    )
    assert_rows(
        dictionaries.canonicalize(df, "name", raw_only_df),
        [*expected_common, ("newer", True)],
    )
    assert_rows(
        dictionaries.find_unknown_keys(
            df.union(df), "name", lenient_df.selectExpr("raw AS name")
        ),
        [("odd", 2)],
    )
    with pytest.raises(Exception, match="Unknown name: odd"):
        dictionaries.canonicalize(df, "name", lenient_df, strict=True).collect()


def test_lenient_cast_skips_columns_with_uncastable_values(spark):
    df = create_local_df(spark, [("1", "1"), (None, "-")], "clean string, mixed string")
    cast_df = reshape.cast_columns(df, {"clean": "int", "mixed": "int"}, lenient=True)
    assert cast_df.dtypes == [("clean", "int"), ("mixed", "string")]


def test_rename_rejects_duplicate_column_names(facts):
    assert reshape.rename_by_rule(facts, str.upper).columns == ["KEY", "V"]
    with pytest.raises(ValueError, match="same name"):
        reshape.rename_by_rule(facts, lambda _: "same")


def test_transpose_round_trip(spark):
    df = create_local_df(
        spark,
        [(1, "x", 1, None), (1, "y", 3, 4)],
        "sheet int, line string, a int, b int",
    )
    transposed_df = reshape.transpose_keyed(df, "line", ["x", "y"], ["sheet"])
    assert_rows(transposed_df, [(1, "a", 1, 3), (1, "b", None, 4)])
    assert_rows(
        reshape.transpose_keyed(transposed_df, "field", ["a", "b"], ["sheet"], "line"),
        df,
    )


def test_padding_adds_null_rows_once_per_key(facts):
    padded_df = reshape.pad_categories(
        facts.filter("key = 'a'").withColumn("grade", lit("1")),
        ["key"],
        "grade",
        ["x", "y"],
    )
    assert_rows(
        padded_df, [("a", 1, "1"), ("a", 2, "1"), ("a", None, "x"), ("a", None, "y")]
    )
