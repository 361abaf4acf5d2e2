"""Tests for business rules, using small inputs and hand-computed results. All text is synthetic."""

import datetime as dt
import json

from tablewright.plans.airline.fares import list_fare_restoration
from tablewright.plans.airline.seats import ticket_booking_reconciliation
from tablewright.plans.buildings.curves import hvac_sequence_samples
from tablewright.plans.buildings.floors import hvac_floor_readings
from tablewright.plans.greenhouse.messages import telemetry_flatten
from tablewright.plans.prices.dashboard import actual_prices, get_covered_days
from tablewright.plans.prices.series import load_series
from tablewright.plans.reports.ledgers import stock_ledger_load
from tablewright.plans.reports.vehicles import domestic_report_load
from tablewright.plans.vision.inspection import image_otsu_thresholds
from tablewright.plans.vision.labelling import (
    detector_label_export,
    parse_manifest_records,
)
from tablewright.sources.tables import read_table
from tests.support import (
    Run,
    assert_rows,
    collect_column,
    make_lookup_rows,
    write_tables,
)


def january(day: int) -> dt.date:
    return dt.date(2022, 1, day)


def make_coupon(
    ticket_no: str,
    issue_date: str = "20220101",
    fare_class: str = "Y",
    code: str | None = None,
) -> tuple:
    return (
        ticket_no,
        1,
        "2022-01-20",
        issue_date,
        "Q0",
        fare_class,
        "Y",
        "HUB",
        45_000.0,
        code,
    )


def make_sheet_cells(
    path: str, sheet_no: int, rows: dict[int, dict[int, str]]
) -> list[tuple]:
    return [
        (path, sheet_no, row, col, cell)
        for row, cells in rows.items()
        for col, cell in cells.items()
    ]


def test_restores_list_fares(spark, tmp_path):
    lookups = make_lookup_rows(
        fare_class=[
            {"class_value": fare_class, "class_group": "economic"}
            for fare_class in "YBM"
        ],
        discount=[
            {"year": 2022, "discountcode": code, "low_season": rate}
            for code, rate in [("CH", 0.25), ("ST", 1.0)]
        ],
    )
    coupons = [
        make_coupon(f"child {fare_class}", fare_class=fare_class, code="CH")
        for fare_class in "YBM"
    ] + [make_coupon("free", code="ST")]
    restored_df = list_fare_restoration(
        spark,
        write_tables(
            tmp_path, coupons=coupons, bookings=[], flights=[], lookups=lookups
        ),
    )
    assert_rows(
        restored_df.select("ticketno", "fix_fare"),
        [("child Y", 65_000), ("child B", 45_000), ("child M", 50_000)],
    )


def test_reconciliation_deduplicates_coupons(spark, tmp_path):
    coupons = [
        make_coupon("a"),
        make_coupon("a"),
        make_coupon("b"),
        make_coupon("c", "2022-01-02"),
    ]
    bookings = [
        (1, january(20), january(day), "Q0", "Y", "Y", sold, 0)
        for day, sold in [(1, 2), (2, 2), (3, 1)]
    ]
    reconciled_df = ticket_booking_reconciliation(
        spark, write_tables(tmp_path, coupons=coupons, bookings=bookings)
    )
    expected = [
        (2, 2, 0, "equal"),
        (1, None, 1, "tickets_only"),
        (None, -1, 1, "bookings_only"),
    ]
    assert_rows(
        reconciled_df.select("tickets", "sold", "difference", "status"), expected
    )


def test_price_correction_removes_days_from_dashboard_but_not_series(spark, tmp_path):
    prices = [
        ("a", 1, 10.0),
        ("a", 2, 20.0),
        ("a", 3, 30.0),
        ("a", 4, 40.0),
        ("b", 2, None),
        ("b", 4, 44.0),
    ]
    rows = [
        {
            "board_id": 1,
            "grade": "1",
            "source_file": file,
            "trade_date": january(day),
            "price_total": price,
        }
        for file, day, price in prices
    ]
    input_dir = write_tables(tmp_path, market_prices=rows)
    assert collect_column(load_series(spark, input_dir), "demand", "trade_date") == [
        10,
        10,
        30,
        44,
    ]
    prices_df = read_table(spark, input_dir, "market_prices")
    dashboard_df = actual_prices(prices_df, get_covered_days(prices_df)).filter(
        "measure = 'price_total'"
    )
    assert_rows(
        dashboard_df.select("trade_date", "value"),
        [(january(1), 10), (january(2), None), (january(4), 44)],
    )


def test_loads_domestic_report(spark, tmp_path):
    rows = {
        7: {1: "Alfa Co", 4: "Car", 5: "Old\n One", 8: "12"},
        8: {1: "Ignored", 5: "Sub total", 8: "12"},
        9: {5: "Luxe", 8: "-"},
        13: {5: "A footnote"},
    }
    lookups = make_lookup_rows(
        company=[{"raw": "AlfaCo", "canonical": "Alfa"}],
        brand=[{"raw": "Alfa", "canonical": "Arrow"}],
        master=[
            {"former_model": "Old  One", "model": "One"},
            {"brand": "Velmora", "model": "Luxe"},
        ],
    )
    cells = make_sheet_cells("domestic/n/2022/01/good", 4, rows) + make_sheet_cells(
        "domestic/n/2022/02/bad", 4, rows | {9: {5: "Novel"}}
    )
    report_df = domestic_report_load(
        spark, write_tables(tmp_path, report_cells=cells, lookups=lookups)
    )
    expected = [
        (1, "Alfa", "Arrow", "Car", "One", 12, True),
        (1, "Alfa", "Velmora", "Car", "Luxe", 0, True),
        (2, "Alfa", "Arrow", "Car", "One", 12, False),
        (2, "Alfa", "Arrow", "Car", "Novel", 0, False),
    ]
    assert_rows(
        report_df.select(
            "month", "company", "brand", "category", "model", "domestic", "accepted"
        ),
        expected,
    )


def test_loads_stock_ledger_with_merged_headers(spark, tmp_path):
    rows = {
        3: {5: "Cold"},
        4: {5: "Loin", 6: "Rib", 7: "Subtotal"},
        11: {2: "2022-01-03", 4: "order(kg)", 5: "1.5", 7: "1.5"},
        12: {4: "receipt(kg)", 5: "-", 6: "2"},
    }
    cells = make_sheet_cells("ledger/n/2022/01/resent", 1, rows) + make_sheet_cells(
        "ledger/n/2022/01/first", 1, rows
    )
    ledger_df = stock_ledger_load(spark, write_tables(tmp_path, report_cells=cells))
    expected = [
        ("order", "Cold_Loin", 1.5),
        ("order", "Cold_Rib", 0),
        ("receipt", "Cold_Loin", None),
        ("receipt", "Cold_Rib", 2),
    ]
    assert_rows(
        ledger_df.select("entry_date", "kind", "item", "quantity"),
        [(january(3), *row) for row in expected],
    )


def test_air_handlers_can_be_mapped_to_other_floors(spark, tmp_path):
    reading = {
        "reading_id": 1,
        "building_id": 1,
        "ts": dt.datetime(2022, 1, 1),
        "ahu07_return_temp": 19.0,
    }
    input_dir = write_tables(tmp_path, hvac_readings=[reading | {"fcu_1f_2": 1.0}])
    floors_df = hvac_floor_readings(spark, input_dir, air_handlers={"ahu07": "1F"})
    assert_rows(floors_df.select("floor", "return_temp", "fcu_on"), [("1F", 19, 1)])


def test_sequence_samples_respect_window_sizes_and_skip_unheated_days(spark, tmp_path):
    timestamps = [
        dt.datetime(2022, 1, 1) + dt.timedelta(minutes=15 * step)
        for step in range(7 * 96)
    ]
    readings = [
        {
            "reading_id": i,
            "building_id": 1,
            "ts": ts,
            "ahu05_return_temp": ts.day,
            "ahu05_fan_minutes": int(ts.day != 6),
        }
        for i, ts in enumerate(timestamps)
    ]
    input_dir = write_tables(tmp_path, hvac_readings=readings)
    samples_df = hvac_sequence_samples(
        spark, input_dir, look_back=1, horizon=2, stride=3
    )
    expected = [
        (january(2), [1] * 96, [2] * 96 + [3] * 96, True),
        (january(5), [4] * 96, [5] * 96 + [7] * 96, False),
    ]
    assert_rows(
        samples_df.select("target_date", "inputs", "targets", "contiguous"), expected
    )


def test_binarisation_supports_inversion_and_reports_truncated_images(spark, tmp_path):
    image = {
        "path": "whole.png",
        "width": 3,
        "height": 1,
        "channels": 1,
        "pixels": [10, 20, 200],
    }
    files = [image, image | {"path": "cut.png", "height": 2}, {"path": "empty.txt"}]
    run = Run(
        image_otsu_thresholds(
            spark, write_tables(tmp_path, vision_files=files), str(tmp_path), True
        ),
        tmp_path,
    )
    assert_rows(run.result, [("whole.png", 20, 3, 10, 1, 50 / 3)])
    assert list(run.table("binarised_images").pixels[0]) == [255, 255, 0]
    assert list(run.table("unreadable/images").path) == ["cut.png"]


def test_keeps_latest_valid_message_per_minute_without_merging_fields(spark, tmp_path):
    prefix = '{"event_date_min": "2022-01-01 00:00:00", '
    payloads = [
        prefix + '"day_night": 1, "top_window$1": 5}',
        prefix + '"top_window$1": 7}',
        prefix + '"top_window$1": 9',
    ]
    feed = [
        (message_id, 1, 1, dt.datetime(2022, 1, 1), payload, None)
        for message_id, payload in enumerate(payloads)
    ]
    readings_df = telemetry_flatten(spark, write_tables(tmp_path, greenhouse_feed=feed))
    assert_rows(readings_df.select("day_night", "top_window_1"), [(None, 7)])


def test_converts_manifest_to_labels_and_reports_rejection_reasons(spark, tmp_path):
    def make_line(class_id=0, left=0, n_sizes=1, source_ref="frames/a.b.jpg"):
        box = {"class_id": class_id, "left": left, "top": 20, "width": 2, "height": 60}
        boxes = {
            "image_size": [{"width": 32, "height": 100}] * n_sizes,
            "annotations": [box],
        }
        return json.dumps(
            {
                "source-ref": source_ref,
                "gt-boxes": boxes,
                "gt-boxes-metadata": {"class-map": {"0": "van"}},
            }
        )

    lines = [
        make_line(),
        "",
        '{"source-ref": "x"}',
        make_line()[:-1],
        make_line(source_ref=None),
        make_line(n_sizes=2),
        make_line(left=0.5),
        make_line(7),
    ]
    files = [
        {"path": "yard/j/output.manifest", "body": "\n".join(lines)},
        {
            "path": "yard/j/data.json",
            "body": '{"labels": [{"label": "cone"}, {"label": "van"}]}',
        },
    ]
    input_dir = write_tables(tmp_path, vision_files=files)
    assert_rows(
        detector_label_export(spark, input_dir),
        [("j", "a", 1, "1 0.0312 0.5000 0.0625 0.6000\n")],
    )
    assert dict(
        parse_manifest_records(read_table(spark, input_dir, "vision_files"))
        .select("line_no", "reason")
        .collect()
    ) == {
        1: None,
        4: "not a JSON object",
        5: "no source-ref",
        6: "not exactly one positive image size",
        7: "box without integer sides",
        8: "class missing from the class-map",
    }
