"""Small synthetic raw tables for tests, with frequent ties, duplicates, nulls and malformed text."""

import datetime as dt
import json
import random

from tablewright.plans.greenhouse.messages import READING_JSON_KEYS
from tests.support import make_lookup_rows

NAN, INF = float("nan"), float("inf")


class DirtyDataRandom(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def spoil(self, value, *dirty_values, chance=0.08):
        """Return None or one of `dirty_values` with probability `chance`, otherwise `value`."""
        return self.choice([None, *dirty_values]) if self.random() < chance else value

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_lookups() -> list[dict]:
    date = dt.date
    name_mappings = {
        "company": [
            ("AlfaCo", "Old"),
            ("AlfaCo", "Alfa"),
            ("Beta Ltd", "Beta"),
            ("베타", "Beta"),
            (None, "Gamma"),
            ("Void", None),
        ],
        "brand": [
            ("Alfa", "Arrow"),
            ("Beta", "Bolt"),
            ("BOLT", "Bolt"),
            ("Beta", "Bolt"),
        ],
    }
    models = [
        ("Velmora", "V  One", "V0"),
        ("Arrow", " A1\t", "A  Zero"),
        ("Bolt", "B1", "A1"),
        (None, None, "Gone"),
        ("Bolt", "B2", "V0"),
    ]
    discount_rates = [
        (2022, "RS", 0.9, 0.9),
        (2022, "RS", 0.2, 0.25),
        (2021, "RS", None, 0.5),
        (2022, "ST", 1.0, 0.0),
        (2022, None, 0.5, 0.5),
    ]
    seasons = [
        (date(2021, 12, 30), date(2022, 1, 1)),
        (date(2022, 1, 1), date(2022, 1, 1)),
        (date(2022, 1, 2), None),
        (date(2022, 1, 9), date(2022, 1, 3)),
    ]
    premium_rules = [
        (
            year,
            origin,
            weekday,
            int(weekday > 4),
            (1, 1, None, 0)[weekday % 4],
            "half" if weekday % 3 else None,
        )
        for year in (2021, 2022)
        for origin in ("HUB", "ISL", "FAR")
        for weekday in range(7)
    ]
    taxonomy = [
        ("TS", "B", "Tops", "T  shirt / Top/Top|"),
        ("TS", "B", "Wear", "Tee"),
        ("SH", "J", "Legs", " / a / / b"),
        ("SH", "B", None, "x"),
    ]
    lookup_specs = {
        **{
            name: (("raw", "canonical"), pairs) for name, pairs in name_mappings.items()
        },
        "master": (("brand", "model", "former_model"), models),
        "fare_class": (
            ("class_value", "class_group"),
            [
                ("Y", "economic"),
                ("Y", "economic"),
                ("B", "economic"),
                ("A", "event"),
                (None, "economic"),
            ],
        ),
        "discount": (
            ("year", "discountcode", "peak_season", "low_season"),
            discount_rates,
        ),
        "season": (("peak_season_s", "peak_season_e"), seasons),
        "premium_rule": (
            ("year", "startseg", "departureweekday", "weekend", "premium", "option"),
            [*premium_rules[1:], (2022, "HUB", 0, 1, 0, None)],
        ),
        "taxonomy": (("item_code", "brand", "detail", "item_name"), taxonomy),
        "holiday": (
            ("holiday_date",),
            [(date(2022, 1, 5),), (date(2022, 1, 5),), (None,), (date(2022, 2, 1),)],
        ),
        "device": (
            ("device_no", "actuator", "nickname"),
            [
                (1, "side_window_1", "old"),
                (1, "top_window_1", None),
                (2, "fan", "Fan"),
                (None, "top_window_2", "x"),
            ],
        ),
        "base_class": (("label",), [("van",), (None,), ("cone",), ("van",)]),
    }
    lookups = {
        name: [dict(zip(fields, row)) for row in rows]
        for name, (fields, rows) in lookup_specs.items()
    }
    return make_lookup_rows(**lookups) + [{"entry_id": 9_999, "list_name": "master"}]


def _generate_airline_tables(rng: DirtyDataRandom) -> dict:
    departures = [
        (flight_no, dt.date(2021, 12, 29) + dt.timedelta(n))
        for flight_no in (1, 2, -3)
        for n in range(7)
    ]
    capture_dates = [
        dt.date(2012, 12, 31),
        dt.date(2013, 1, 1),
        dt.date(2021, 12, 20),
        dt.date(2022, 12, 31),
        dt.date(2023, 1, 1),
    ]

    def format_dirty_date(day):
        return rng.spoil(
            day.strftime(rng.pick("%Y-%m-%d", "%Y%m%d")),
            "",
            "2022-02-30",
            "2022-1-01",
            "2022-0101",
            f"{day}\n",
            f" {day}",
        )

    coupons = [
        (
            rng.pick("", *"abcdefghijk"),
            rng.spoil(flight_no, 77),
            format_dirty_date(day),
            format_dirty_date(rng.choice(capture_dates)),
            rng.spoil("Q0", ""),
            rng.spoil(rng.pick("Y", "B"), "y", "A", "B "),
            rng.spoil("Y", "C"),
            rng.spoil(rng.pick("HUB", "ISL"), "", "FAR"),
            rng.spoil(
                rng.pick(9_000.0, 12_000.0, 12_000.0, 15_500.0),
                0.0,
                -5_000.0,
                NAN,
                INF,
                1e6,
            ),
            rng.pick(None, "", "CH", "RS", "ST"),
        )
        for flight_no, day in rng.choices(departures, k=600)
    ]
    bookings = [
        (
            *departure,
            rng.choice(capture_dates),
            rng.spoil("Q0"),
            rng.spoil(rng.pick("Y", "B")),
            rng.spoil("Y", "C"),
            rng.spoil(rng.randrange(5)),
            rng.spoil(rng.randrange(3)),
        )
        for departure in rng.choices(departures, k=300)
    ]
    departure_times = [dt.time(11, 59), dt.time(12), dt.time(0, 5)]
    flights = [
        (
            flight_no,
            day,
            rng.spoil("Y", "C"),
            rng.spoil(rng.pick(6, 9), 0),
            rng.spoil(dt.datetime.combine(day, rng.choice(departure_times))),
            None,
        )
        for flight_no, day in rng.choices(departures, k=40)
    ]
    return {
        "coupons": rng.with_repeats(coupons),
        "bookings": rng.with_repeats(bookings),
        "flights": rng.with_repeats(flights),
    }


def _generate_retail_tables(rng: DirtyDataRandom) -> dict:
    product_codes = [
        f"{brand}{year}0000{kind}{n}"
        for brand in "BJ"
        for year in "0MZ"
        for kind in ("TS", "SH")
        for n in range(3)
    ]
    users = [f"u{n}" for n in range(30)] + ["guest"] * 12 + ["U1", ""]
    timestamps = [
        dt.datetime(2021, 3, 14, 2, 30, 0, 999_999),
        dt.datetime(2021, 12, 31, 23, 59),
        dt.datetime(2022, 3, 13, 2, 30),
        dt.datetime(2022, 4, 1),
    ]
    colours = ("RED", "RED", "red", "BLU")
    orders = [
        (
            rng.pick(0, rng.randrange(60)),
            rng.spoil(rng.choice(users)),
            rng.spoil(
                rng.choice(product_codes[:-3]),
                "2800",
                "TK1",
                "Y9",
                "",
                product_codes[0].lower(),
            ),
            rng.spoil(rng.choice(colours), " RED", ""),
            rng.spoil(1, -1, 40),
            rng.spoil(rng.pick(100, 250)),
            rng.spoil(rng.pick("APP", "PC"), "pc", "a.b`c"),
            rng.spoil(
                rng.choice(timestamps), dt.datetime(1969, 12, 31, 23, 59, 59, 500_000)
            ),
        )
        for _ in range(900)
    ]
    orders += [
        (100 + n, "u0", rng.choice(product_codes), None, 1, 100, "PC", timestamps[1])
        for n in range(100)
    ]
    products = [
        (
            rng.choice(product_codes),
            rng.spoil(rng.pick('"Aero", light', "똠방 티", "Cap", "cap", "two\nlines")),
            rng.spoil("TOP", "TICKET"),
            rng.spoil(rng.choice(colours), "GRN"),
            None,
            rng.spoil(rng.pick("Brenvik", "Jorquist", "Golf")),
            rng.spoil(rng.pick("F", "M")),
            rng.spoil(rng.pick("Golf,Snow/Golf", "Snow| Warm", "golf,,New"), ""),
            rng.spoil(rng.pick(10, 20)),
            rng.spoil(rng.choice(timestamps[:2])),
        )
        for _ in range(160)
    ]
    members = [
        (
            rng.choice(users),
            rng.spoil(rng.pick("F", "M")),
            rng.spoil(rng.pick(30, 59, 60), 2022),
            None,
            *[rng.spoil(rng.pick("gold", "vip"), "Gold") for _ in range(6)],
        )
        for _ in range(45)
    ]
    return {
        "shop_orders": rng.with_repeats(orders),
        "products": rng.with_repeats(products),
        "members": rng.with_repeats(members),
    }


def _generate_price_rows(rng: DirtyDataRandom) -> list:
    rows = []
    for board, file, start_offset, num_days in [
        (1, "a", 0, 70),
        (1, "b", 20, 45),
        (1, "c", 30, 2),
        (2, "a", 0, 9),
        (3, "a", 5, 1),
        (5, "a", -700, 740),
    ]:
        for offset in [
            0,
            num_days - 1,
            *rng.choices(range(num_days), k=min(2 * num_days, 150)),
        ]:
            day = rng.spoil(
                dt.date(2022, 1, 1) + dt.timedelta(start_offset + offset), chance=0.02
            )
            measures = [
                rng.spoil(float(rng.pick(10, 11, 20)), 0.0, NAN, INF, chance=0.2)
                for _ in range(14)
            ]
            rows.append(
                (
                    board,
                    file,
                    day,
                    rng.spoil(rng.pick("1", "1", "2"), "sow", ""),
                    *measures,
                )
            )
    rows += [
        (board, "a", dt.date(2022, 1, 3), grade, price, *[None] * 13)
        for board, grade, price in [(1, "1+", None), (4, "offgrade", 5.0)]
    ]
    return rng.with_repeats(rows)


_NUMBERS = [
    *["7", "-2", "1.5"] * 8,
    None,
    "-",
    "",
    " 3",
    "1,200",
    "4\n",
    "1e3",
    "5.",
    "9" * 25,
]
_DATES = [
    *(f"2022-01-{day}" for day in range(10, 24)),
    None,
    None,
    None,
    "2022-02-30",
    "20220105",
    "Sum",
]
_NAME_COLUMNS = {
    ("domestic", 1): ["Alfa Co", "베타", "Beta", "  ", None, None],
    ("domestic", 4): ["Car", "Van", None],
    ("domestic", 5): [
        "V One",
        "V\n0",
        " A  Zero",
        "A1",
        "B2",
        "Gone",
        "Sub total",
        "an OEM import",
        None,
    ],
    ("import", 1): ["AlfaCo", "Beta \n Ltd", None],
    ("import", 2): ["BOLT", "Alfa", None],
    ("import", 3): ["A1", "V One", "-", "New", None],
}


def _cell_options(
    report_type: str, sheet: int, row: int, col: int, include_invalid: bool
) -> list:
    if (report_type, col) in _NAME_COLUMNS:
        return _NAME_COLUMNS[report_type, col] + (
            ["Who", "Gamma", "", "Void"] if include_invalid else []
        )
    match report_type, sheet, row, col:
        case "ledger", 1, 3 | 4, _:
            return ["Cold", "Total", "Subtotal", "Loin", "Loin", None, None]
        case ("ledger", 1, _, 2) | ("ledger", 2, 4, _):
            return _DATES
        case "ledger", 1, _, 4:
            return [*["order(kg)"] * 6, "receipt(kg)(x)", "order", "(", None]
        case "ledger", 2, 5, _:
            return ["packs", "weight", "Packs", None]
        case "ledger", 2, _, 2 | 3 | 4:
            return ["a", "b", None]
    return _NUMBERS


def _reports(rng: DirtyDataRandom) -> list:
    cells = []
    for report_type, sheets, width in [
        ("domestic", (1, 4), 10),
        ("import", (1,), 18),
        ("ledger", (1, 2), 15),
    ]:
        paths = [
            f"{report_type}/{folder}/{name}"
            for folder in ("north/2022/01", "north/2022/02", "south/2021/12")
            for name in "abc"
        ]
        for path in [
            *paths,
            f"{report_type}/north/2022/stray",
            f"{report_type}/north/2022/01/deep/z",
        ]:
            include_invalid = rng.random() < 0.3
            height = 32 if path.endswith("01/c") else rng.pick(5, 17, 19, 19)
            coords = [
                (sheet, row, col)
                for sheet in sheets
                for row in range(3, height)
                for col in range(1, width + 1)
            ]
            coords = [pos for pos in coords if rng.random() < 0.9]
            cells += [
                (
                    path,
                    *pos,
                    rng.choice(_cell_options(report_type, *pos, include_invalid)),
                )
                for pos in coords
            ]
            cells.append((path, sheets[-1], 40, 40, None))
    return cells


def _generate_building_rows(rng: DirtyDataRandom) -> list:
    rows = []
    for building, start, num_days, error_rate in [
        (1, dt.datetime(2022, 3, 5), 12, 0.0005),
        (1, dt.datetime(2022, 11, 5), 2, 0.0),
        (2, dt.datetime(2022, 10, 31), 3, 0.08),
    ]:
        for step in range(96 * num_days):
            hour = step % 96 / 4
            is_heating = 5 <= hour < 9 or 13 <= hour < 14
            base_temp = (
                14
                + 2 * min(max(hour - 5, 0), 4)
                + (hour - 13 if 13 <= hour < 14 else 0)
            )
            for _ in range(rng.pick(0, 2) if rng.random() < error_rate else 1):
                floor_readings = []
                for floor in range(3):
                    room_temp = rng.spoil(
                        round(
                            base_temp
                            - floor * (base_temp - 14) / 3
                            + rng.pick(0, 0, 0.1, -0.7),
                            1,
                        ),
                        0.0,
                        0.0,
                        NAN,
                        chance=0.03,
                    )
                    floor_readings += [
                        room_temp,
                        rng.spoil(30.0),
                        rng.spoil(18.0, INF),
                        rng.spoil(15.0 * is_heating, 7.0, chance=0.04),
                        0.0,
                        rng.spoil(1.0 * is_heating),
                        rng.spoil(0.0),
                    ]
                timestamp = rng.spoil(
                    start + dt.timedelta(minutes=15 * step),
                    start + dt.timedelta(minutes=15 * step, seconds=1),
                    chance=error_rate,
                )
                rows.append(
                    (
                        building,
                        timestamp,
                        rng.spoil(rng.pick(2.4, 2.5, 5.4), 30.0, NAN, chance=0.2),
                        *floor_readings,
                    )
                )
    rows.append((3, dt.datetime(2022, 1, 1), *[None] * 22))
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_greenhouse_rows(rng: DirtyDataRandom) -> list:
    rows = []
    for controller, num_minutes in [(1, 260), (2, 190), (3, 1)]:
        for minute in [
            *range(num_minutes),
            *rng.choices(range(num_minutes), k=num_minutes // 10),
        ]:
            ts = dt.datetime(2022, 3, 13, 0, 30) + dt.timedelta(minutes=minute)
            reading = {
                "event_date_min": rng.spoil(
                    str(ts), "2022-02-30 00:00:00", f"{ts}.0", 5, chance=0.02
                ),
                "memo": {"a": [1]},
            }
            for key in READING_JSON_KEYS:
                clean_value = (
                    rng.pick(1, 2)
                    if "sensor" not in key
                    else (
                        1.2
                        if "soil" in key
                        else round(20 + minute / 50 + rng.random(), 1)
                    )
                )
                if "soil_ph" not in key and not (
                    key.endswith("$2") and minute % 40 < 3
                ):
                    reading[key] = rng.spoil(
                        clean_value,
                        "ERR",
                        "12",
                        True,
                        [1],
                        {"x": 1},
                        100,
                        0,
                        chance=0.006,
                    )
            text = json.dumps(reading)
            rows.append(
                (
                    7_000 + controller % 2,
                    controller,
                    rng.spoil(
                        text,
                        text[:-1],
                        text + "}",
                        f"[{text}]",
                        "",
                        text.replace("1.2", "1e999"),
                    ),
                    None,
                )
            )
            if minute % 3 == 0:
                command = {
                    "device_no": rng.spoil(rng.pick(1, 2, 9)),
                    "command": rng.pick("Open", "Close", "Stop", "open"),
                    "duration": rng.pick(None, 0, 5),
                }
                command |= {
                    "event_date": rng.spoil(
                        f"{ts}.123",
                        "2022-03-13 25:00:00.000",
                        str(ts)[:16],
                        str(ts)[:15],
                    ),
                    "client_ip": rng.pick(None, "lan"),
                }
                rows.append((7_000, controller, None, command))
    return rng.with_repeats(
        [
            (row_id, site, controller, dt.datetime(2022, 4, 1), *payload)
            for row_id, (site, controller, *payload) in enumerate(rows)
        ]
    )


def _generate_vision_files(rng: DirtyDataRandom) -> list:
    def make_image(path):
        width = rng.pick(1, 3, 8, 11)
        height = rng.pick(1, 5, 12)
        channels = rng.spoil(rng.pick(1, 1, 3), 2) or 1
        levels = rng.pick(
            [0], [255], [0, 50, 51, 120, 121, 255], [10, 20, 30], range(256)
        )
        pixels = rng.choices(levels, k=width * height * channels)
        pixels = rng.spoil(
            pixels,
            pixels[1:],
            [256, *pixels[1:]],
            [None, *pixels[1:]],
            [-1, *pixels[1:]],
            [],
            chance=0.15,
        )
        return {
            "path": path,
            "width": rng.spoil(width, 0, chance=0.04),
            "height": height,
            "channels": channels,
            "pixels": pixels,
        }

    def make_manifest_line():
        def make_box():
            coords = {
                field: rng.spoil(rng.pick(1, 5, -3, 40), 1.5, "2", chance=0.02)
                for field in ("left", "top", "height", "width")
            }
            return {"class_id": rng.spoil(rng.randrange(3), 7, chance=0.04), **coords}

        size = {"width": rng.spoil(32, 0, "32"), "height": 160}
        boxes = {
            "image_size": rng.spoil([size], [], [size, size]),
            "annotations": [make_box() for _ in range(rng.randrange(4))],
        }
        record = {
            "source-ref": rng.spoil(rng.pick("s://a/f1.jpg", "f1.v2.jpg", "a/f2")),
            rng.spoil("gt-boxes") or "other": boxes,
        }
        text = json.dumps(
            record
            | {
                "gt-boxes-metadata": rng.spoil(
                    {"class-map": {"0": "van", "1": "Cone", "2": "crate"}}
                )
            }
        )
        return rng.spoil(text, text[:-2], " ", "[]", text + "\r", chance=0.15) or ""

    def make_label_text():
        lines = [
            [
                rng.spoil(
                    rng.pick("0", "1", "02"), "9", "-1", "1.0", "0" * 10, chance=0.05
                )
                or "3"
            ]
            for _ in range(rng.randrange(3))
        ]
        lines = [
            line
            + [
                rng.spoil(
                    rng.pick("0.5", "0.25", "1", "-0.1"), ".5", "1e-3", chance=0.02
                )
                or ""
                for _ in range(4)
            ]
            for line in lines
        ]
        return rng.spoil(
            rng.pick("\n", "\r\n", " ").join(
                rng.pick(" ", "\t").join(line) for line in lines
            )
        )

    folders = [
        f"{dataset}/{split}/{label}"
        for dataset in ("defect", "scalp")
        for split in ("train", "val")
        for label in ("Hole", "hole", "Swell_a", "bSwell")
    ]
    folders += [
        "defect/test/Hole",
        "defect/train/Hole/.ipynb_checkpoints",
        "defect/train/.ipynb_checkpoints",
        "sketch/val/ring",
        "scalp/val/new",
        "mono/train/only",
    ]
    files = [make_image(f"{folder}/{n}.png") for folder in folders for n in range(5)]
    labels_json = json.dumps(
        {
            "labels": [
                {"label": "Cone"},
                {"label": "van"},
                {"label": "Cone"},
                {"other": 1},
                {"label": "äpfel"},
            ]
        }
    )
    for job, body in [
        ("a", labels_json),
        ('b "=é', labels_json.replace("van", "crate")),
        ("007", labels_json[:-1]),
        ("d", None),
    ]:
        files += [{"path": f"yard/{job}/data.json", "body": body}]
        files += [
            {
                "path": f"yard/{job}/output.manifest",
                "body": "\n".join(make_manifest_line() for _ in range(40)),
            }
        ]
        for stem in [f"f{n}" for n in range(12)] + ["f1.v2", 'f"똠']:
            files.append(
                {"path": f"yard/{job}/labels/{stem}.txt", "body": make_label_text()}
            )
            files += [
                make_image(f"yard/{job}/images/{stem}.{suffix}")
                for suffix in rng.sample(["jpg", "JPG", "png", "jpg.bak"], 2)
            ]
    return [file | {"modified_at": dt.datetime(2022, 1, 1)} for file in files]


def _generate_weather_rows(rng: DirtyDataRandom) -> list:
    days = [
        dt.datetime(2021, 12, 20),
        *(dt.datetime(2021, 12, 29) + dt.timedelta(n) for n in range(6)),
    ]
    return [
        (
            row_id,
            rng.spoil(rng.pick("HUB", "ISL"), "hub", "HUB "),
            rng.spoil(rng.choice(days) + dt.timedelta(hours=rng.pick(0, 12, 23))),
            rng.spoil(rng.uniform(-5, 9), NAN, INF, chance=0.4),
            rng.pick(None, 0.5, 2.0, NAN, -INF),
            rng.spoil(rng.randrange(11), chance=0.4),
        )
        for row_id in range(70)
    ]


def _generate_dimension_tables(rng: DirtyDataRandom) -> dict:
    def pick_controller_key():
        return rng.pick(7_000, 7_000, 7_001, 7_002), rng.pick(1, 2, 3)

    return {
        "greenhouse_sites": [
            (n, rng.pick(7_000, 7_002), f"site {n}", rng.spoil("north"), None)
            for n in range(5)
        ],
        "greenhouse_controllers": [
            (n, *pick_controller_key()[::-1], f"model {n}", rng.spoil("1.0"))
            for n in range(5)
        ],
        "greenhouse_devices": [
            (
                n,
                *pick_controller_key(),
                rng.pick(1, 2, 3),
                "sensor",
                f"device {n}",
                None,
            )
            for n in range(24)
        ],
    }


def generate_dirty_tables(seed: int) -> dict[str, list]:
    """Generate rows for every raw table, keyed by table name."""
    rng = DirtyDataRandom(seed)
    return {
        "lookups": _generate_lookups(),
        **_generate_airline_tables(rng),
        **_generate_retail_tables(rng),
        "market_prices": _generate_price_rows(rng),
        "report_cells": _reports(rng),
        "hvac_readings": _generate_building_rows(rng),
        "greenhouse_feed": _generate_greenhouse_rows(rng),
        "vision_files": _generate_vision_files(rng),
        "airport_weather": _generate_weather_rows(rng),
        **_generate_dimension_tables(rng),
    }
