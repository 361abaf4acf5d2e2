"""Edge-case tests for column expressions."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql.functions import array, col, lit, to_date, upper

from tablewright.functions import dates, logic, numbers, text
from tablewright.functions.documents import parse_json_object
from tablewright.runtime import create_local_df
from tests.support import assert_rows, configured, evaluate_expression

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize(
    ("build", "cases"),
    [
        (lambda: text.strip("v"), {" \ta  b\n　": "a  b", " \n": "", None: None}),
        (lambda: text.halve_spaces("v"), {"a   b    c": "a  b  c"}),
        (
            lambda: text.clean_text(
                "v", text.drop_newlines, text.drop_spaces, text.empty_to_null, upper
            ),
            {"a\n b": "AB", " \n": None},
        ),
        (
            lambda: text.split_part("v", "/", -1),
            {"a/b/c.jpg": "c.jpg", "plain": "plain", "a/": ""},
        ),
        (lambda: text.words("v"), {" 1\t2\r\n3\n": ["1", "2", "3"], "": []}),
        (
            lambda: text.normalize_tags("v", "[,/|]"),
            {"b,a/b": "a|b", "b|| a,B": "| a|B|b", None: None},
        ),
        (
            lambda: text.concat_columns(["v", lit("z")], " | "),
            {"a": "a | z", None: None},
        ),
        (
            lambda: text.split_fixed_width("v", {"type": (7, 8)})["type"],
            {"BM0013PT00435": "PT", "BM": ""},
        ),
        (
            lambda: numbers.parse_decimal("v"),
            {
                "-1.50": -1.5,
                "1.": None,
                ".5": None,
                "1e3": None,
                "4\n": None,
                "٣": None,
            },
        ),
        (
            lambda: numbers.parse_integer("v"),
            {"-007": -7, "1.0": None, "+1": None, "9" * 30: None},
        ),
        (
            lambda: logic.recode("v", {"a": "b", "b": "a", "c": None}),
            {"a": "b", "b": "a", "c": None, "d": "d", None: None},
        ),
        (lambda: logic.mask_values("v", col("v") == "NaN"), {"NaN": None, "x": "x"}),
        (lambda: ~logic.is_true(col("v") == "x"), {"x": False, "y": True, None: True}),
        (
            lambda: logic.label_by_priority(
                {"A": col("v") < "b", "B": col("v") < "c"}, "C"
            ),
            {"a": "A", "b": "B", None: "C"},
        ),
    ],
)
def test_text_expressions(spark, build, cases):
    assert evaluate_expression(spark, build(), list(cases)) == list(cases.values())


def test_parse_dates_requires_valid_date_and_exact_format(spark):
    leap_day = dt.date(2020, 2, 29)
    invalid_dates = [
        "2021-02-29",
        "2020-2-29",
        "2020-0229",
        " 20200229",
        "2020-02-29\n",
        "00000101",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, dates.parse_dates("v"), ["2020-02-29", "20200229"]
    ) == [leap_day, leap_day]
    assert evaluate_expression(spark, dates.parse_dates("v"), invalid_dates) == [
        None
    ] * len(invalid_dates)
    assert evaluate_expression(spark, dates.parse_dates("v"), [20200229], "int") == [
        leap_day
    ]
    assert evaluate_expression(
        spark,
        dates.parse_dates("v", [dates.ISO_DATE_PREFIX_PATTERN]),
        ["2020-02-29T00:00:00Z"],
    ) == [leap_day]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_local_timestamps_ignore_session_time_zone(spark, zone):
    dst_gap_ts = dt.datetime(2022, 3, 13, 2, 30)
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark, dates.parse_timestamp("v"), [str(dst_gap_ts), "2022-03-13 24:00:00"]
        ) == [dst_gap_ts, None]
        assert evaluate_expression(
            spark,
            dates.parse_timestamp_to_minute("v"),
            ["2022-03-13 02:30:59.9", "2022-03-13 02:3"],
        ) == [dst_gap_ts, None]
        assert evaluate_expression(
            spark, dates.add_minutes("v", 150), [dst_gap_ts.date()], "date"
        ) == [dst_gap_ts]
        assert evaluate_expression(
            spark,
            dates.elapsed_time(to_date("v"), "v", "hour"),
            [dst_gap_ts],
            "timestamp_ntz",
        ) == [2.5]
        near_epoch_timestamps = [
            dt.datetime(1970, 1, 1, 9),
            dt.datetime(1970, 1, 1, 8, 59, 59, 900_000),
        ]
        assert evaluate_expression(
            spark,
            dates.epoch_seconds("v", "+09:00"),
            near_epoch_timestamps,
            "timestamp_ntz",
        ) == [0, -1]


def test_calendar_features(spark):
    features = array(*dates.calendar_features("v").values())
    timestamps = [dt.datetime(2022, 12, 5, 13, 7), dt.datetime(2022, 11, 6)]
    expected = [[2022, 12, 5, 13, 7, 787, 0, 1], [2022, 11, 6, 0, 0, 0, 6, 4]]
    assert evaluate_expression(spark, features, timestamps, "timestamp_ntz") == expected


def test_numeric_expressions(spark):
    assert evaluate_expression(
        spark, numbers.finite_or_null("v"), [1.0, NAN, INF, -INF, None], "double"
    ) == [1.0, None, None, None, None]
    assert evaluate_expression(
        spark, numbers.clip_lower("v", 0.0), [-1.0, 2.0, None], "double"
    ) == [0.0, 2.0, None]
    bucket_expr = numbers.numeric_buckets("v", 1_000)
    assert evaluate_expression(
        spark, bucket_expr, [1_999.5, -1.0, 2_000.0], "double"
    ) == [1_000, -1_000, 2_000]


def test_row_sum_and_mean_ignore_nulls(spark):
    df = create_local_df(
        spark, [(1.0, 3.0), (None, 3.0), (None, None)], "a double, b double"
    )
    assert_rows(
        df.select(numbers.row_sum(["a", "b"]), numbers.row_mean(["a", "b"])),
        [(4, 2), (3, 3), (0, None)],
    )


def test_format_quotient_rounds_half_to_even(spark):
    numerators = [*range(-700, 700), 2**32]
    expected = [
        str((Decimal(n) / 640).quantize(Decimal("0.0001"), ROUND_HALF_EVEN))
        for n in numerators
    ]
    assert (
        evaluate_expression(
            spark, numbers.format_quotient(col("v"), lit(640), 4), numerators, "bigint"
        )
        == expected
    )


def test_deterministic_uniform_is_uniformly_distributed_and_varies_by_seed(spark):
    first_sample, second_sample = (
        evaluate_expression(
            spark, numbers.deterministic_uniform(seed, "v"), list(range(4_000)), "int"
        )
        for seed in (1, 2)
    )
    assert (
        0 <= min(first_sample)
        and max(first_sample) < 1
        and first_sample != second_sample
    )
    assert sum(value < 0.25 for value in first_sample) == pytest.approx(1_000, abs=100)


def test_parse_json_object_rejects_malformed_and_non_object_input(spark):
    # The malformed documents are synthetic test data.
    invalid_docs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
        "null",
        "",
        None,
    ]
    invalid_docs += [
        '{"a": 1},"x":1',
        '{"a": 1},"whole":true} junk',
        '{"a": 1},{"a": 2}',
        '{"a": 1}] junk',
    ]
    parsed = evaluate_expression(
        spark,
        parse_json_object("v", "a double, b double"),
        ['{"a": "1", "b": 2, "c": {}}', *invalid_docs],
    )
    assert parsed == [(None, 2.0)] + [None] * len(invalid_docs)
