"""Tests for the profiling jobs, using small inputs and hand-computed results. All text is synthetic."""

import datetime as dt
import json
from tablewright.plans.airline.sales import unmatched_ticket_audit
from tablewright.plans.buildings.floors import hvac_sensor_correlations
from tablewright.plans.greenhouse.devices import (
    command_log_profile,
    command_minute_readings,
    device_command_context,
)
from tablewright.plans.greenhouse.messages import load_readings
from tablewright.plans.prices.quality import (
    price_grade_statistics,
    price_market_correlations,
)
from tablewright.plans.retail.profiles import (
    order_line_histograms,
    product_column_profile,
)
from tablewright.sources.sinks import write_table
from tests.jobs.test_worked_examples import make_coupon, january
from tests.support import Run, assert_rows, make_lookup_rows, write_tables


def make_messages(*payloads: dict) -> list[dict]:
    common_fields = {
        "gsm_key": 7,
        "controller_id": 1,
        "received_at": dt.datetime(2022, 1, 1),
    }
    return [
        common_fields | {"message_id": message_id} | payload
        for message_id, payload in enumerate(payloads)
    ]


def make_reading(minute: int, fields: dict, suffix: str = "") -> dict:
    return {
        "data": json.dumps({"event_date_min": f"2022-01-01 10:{minute}:00", **fields})
        + suffix
    }


def make_command(minute: int, name: str = "Open", **fields) -> dict:
    return {
        "control": {
            "device_no": 1,
            "event_date": f"2022-01-01 10:{minute}:30.000",
            "command": name,
        }
        | fields
    }


def test_unmatched_ticket_audit(spark, tmp_path):
    unmatched_coupon = ("c", 3, *make_coupon("c")[2:])
    input_dir = write_tables(
        tmp_path,
        coupons=[
            make_coupon("a"),
            make_coupon("a"),
            make_coupon("b", "2022-01-02"),
            unmatched_coupon,
        ],
        bookings=[(1, january(20), january(1), "Q0", "Y", "Y", 1, 0)],
        flights=[(1, january(20), "Y", 9, None, None)],
        lookups=make_lookup_rows(
            fare_class=[{"class_value": "Y", "class_group": "economic"}]
        ),
    )
    assert_rows(unmatched_ticket_audit(spark, input_dir), [(january(1), 3, 2, 1, 2)])


def test_sensor_correlations_are_computed_per_building(spark, tmp_path):
    values = [
        (1, 20, 30, 15),
        (1, 21, 32, 15),
        (1, 22, 0, 0),
        (2, 10, 5, 15),
        (2, 11, 4, 15),
    ]
    columns = [
        "building_id",
        "ahu05_return_temp",
        "ahu05_supply_temp",
        "ahu05_fan_minutes",
    ]
    rows = [
        {"reading_id": i, "ts": dt.datetime(2022, 1, 1, i), **dict(zip(columns, row))}
        for i, row in enumerate(values)
    ]
    correlations_df = hvac_sensor_correlations(
        spark, write_tables(tmp_path, hvac_readings=rows)
    )
    pair = ("1F", "return_temp", "supply_temp", 2)
    assert_rows(
        correlations_df.filter("r IS NOT NULL"), [(1, *pair, 1.0), (2, *pair, -1.0)]
    )


def test_load_readings_accepts_key_variants_and_rejects_trailing_content(
    spark, tmp_path
):
    messages = make_messages(
        make_reading(10, {"top_window_1": 5, "top_window$1_run_status": 1}),
        {"data": make_reading(11, {"top_window$1": 6})["data"].replace("$", r"\u0024")},
        make_reading(12, {"top_window$1": 7}, ',"x":1'),
        make_reading(13, {"top_window$1": 8}, ',"whole":true} junk'),
    )
    readings_df = load_readings(spark, write_tables(tmp_path, greenhouse_feed=messages))
    assert_rows(
        readings_df.select("top_window_1", "top_window_1_run_status"),
        [(5, 1), (6, None)],
    )


def test_matches_readings_to_commands_by_minute(spark, tmp_path):
    readings = [
        make_reading(minute, {"top_window$1": minute}) for minute in (10, 11, 12, 13)
    ]
    messages = make_messages(
        *readings,
        make_command(10),
        make_command(10, "Close"),
        make_command(11, "Stop"),
        make_command(12, duration=0),
    )
    matched_df = command_minute_readings(
        spark, write_tables(tmp_path, greenhouse_feed=messages)
    )
    assert_rows(matched_df, [(1, dt.datetime(2022, 1, 1, 10, 10), 10, None, None)])


def test_command_log_profile(spark, tmp_path):
    messages = make_messages(
        make_command(10, actor="Auto"),
        make_command(11, actor="auto"),
        make_command(12),
        make_command(13, client_ip="lan"),
    )
    profile_df = command_log_profile(
        spark, write_tables(tmp_path, greenhouse_feed=messages * 2)
    )
    expected = [(False, "actor", 2, 2, 1, 3, 2 / 3), (True, "actor", 0, 0, 0, 1, 0)]
    assert_rows(profile_df.filter("field = 'actor'"), expected)


def test_unmatched_join_propagates_nulls_to_downstream_joins(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        greenhouse_feed=make_messages(
            make_command(10), make_command(11), make_command(12, device_no=None)
        ),
        greenhouse_devices=[
            (1, 7, 1, 1, None, "old", None),
            (2, 7, 1, 1, None, "vent", None),
            (3, 7, 2, 1, None, "fan", None),
        ],
        greenhouse_controllers=[(1, 1, 7, "mark 1", None)],
        greenhouse_sites=[(1, 7, "hill", None, None)],
    )
    run = Run(
        device_command_context(spark, input_dir, f"{tmp_path}/out"), tmp_path / "out"
    )
    context_df = run.result.select(
        "message_id",
        "status",
        "device_name",
        "controller_model",
        "site_name",
        "n_commands",
    )
    commanded_rows = [
        (message_id, "commanded", "vent", "mark 1", "hill", 2) for message_id in (0, 1)
    ]
    assert_rows(
        context_df,
        [
            *commanded_rows,
            (2, "unlisted", None, None, None, 1),
            (None, "never_commanded", "fan", None, None, 0),
        ],
    )
    assert run.table("device_command_report").set_index("stage").loc[
        "site_link"
    ].tolist() == [3, 2]


def write_market_prices(tmp_path) -> str:
    prices = [(10, 30, 1), (20, 20, 1), (60, -20, 1), (None, 99, 1)]
    common_fields = {"board_id": 1, "source_file": "a", "grade": "1"}
    rows = [
        common_fields
        | {
            "trade_date": january(day),
            "price_total": total,
            "price_n1": north,
            "price_s1": south,
        }
        for day, (total, north, south) in enumerate(prices, start=1)
    ]
    return write_tables(tmp_path, market_prices=rows)


def test_price_statistics(spark, tmp_path):
    stats_df = price_grade_statistics(spark, write_market_prices(tmp_path)).filter(
        "measure = 'price_total'"
    )
    assert_rows(stats_df, [("1", "price_total", 3, 10, 60, 30, 20, 700**0.5)])


def test_market_correlations(spark, tmp_path):
    correlations_df = price_market_correlations(
        spark, write_market_prices(tmp_path)
    ).filter("n_rows > 0")
    expected = [
        ("price_n1", "price_s1", 4, None),
        ("price_n1", "price_total", 3, -1.0),
        ("price_s1", "price_total", 3, None),
    ]
    assert_rows(correlations_df.select("field_a", "field_b", "n_rows", "r"), expected)


def test_product_column_profile(spark, tmp_path):
    products = [
        {"prod_cd": "A", "color_cd": colour}
        for colour in ("BK", "bk", "BK", "RD", None)
    ]
    profile_df = product_column_profile(
        spark, write_tables(tmp_path, products=products)
    )
    assert_rows(
        profile_df.filter("n_values > 0"), [("color_cd", 4, 3, 2), ("prod_cd", 5, 1, 1)]
    )


def test_order_histograms_include_returns(spark, tmp_path):
    order_lines = [(-1, 100), (0, 100), (1, 199), (1, 200), (10, 300), (None, None)]
    orders = [
        {"ord_no": 1, "prod_qty": quantity, "prod_prc": price}
        for quantity, price in order_lines
    ]
    histograms_df = order_line_histograms(
        spark, write_tables(tmp_path, shop_orders=orders), price_bins=2
    )
    expected_price_bins = [("prod_prc", 0, 100, 200, 3), ("prod_prc", 1, 200, 300, 2)]
    expected_quantity_bins = [
        ("prod_qty", -1, None, 1, 2),
        ("prod_qty", 0, 1, 2, 2),
        ("prod_qty", 2, 10, 100, 1),
    ]
    assert_rows(
        histograms_df.filter("n_rows > 0"), expected_price_bins + expected_quantity_bins
    )
