"""Schemas and readers for the raw input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

PRICE_MEASURES = tuple(
    f"{metric}_{region}"
    for region in ("total", "north", "south", "n1", "n2", "s1", "s2")
    for metric in ("price", "heads")
)

_FLOOR_SENSORS = ", ".join(
    f"{ahu}_return_temp double, {ahu}_supply_temp double, {ahu}_mixed_temp double, "
    f"{ahu}_fan_minutes double, {ahu}_damper double, fcu_{floor}_1 double, fcu_{floor}_2 double"
    for ahu, floor in (("ahu05", "1f"), ("ahu06", "2f"), ("ahu07", "3f"))
)

SCHEMAS = {
    "coupons": (
        "ticketno string, flightno bigint, flightdate string, issuedate string, carrier string, "
        "bookingclass string, cabinclass string, startseg string, fare double, discountcode string"
    ),
    "bookings": (
        "flight_number bigint, flight_departure_date date, capture_date date, airline_code string, "
        "fare_class string, cabin_code string, sold_seats int, available_seats int"
    ),
    "flights": (
        "flight_number bigint, flight_departure_date date, cabin_class string, cabin_authorised_cap int, "
        "leg_departure_date_time timestamp_ntz, leg_arrival_date_time timestamp_ntz"
    ),
    "airport_weather": (
        "observation_id bigint, airport string, observed_at timestamp_ntz, temperature double, rain_mm double, "
        "cloud_tenths int"
    ),
    "shop_orders": (
        "ord_no bigint, usr_id string, prod_cd string, color_cd string, prod_qty int, prod_prc bigint, "
        "ord_channel string, reg_dt timestamp_ntz"
    ),
    "products": (
        "prod_cd string, prod_nm string, item_nm string, color_cd string, color_nm string, brnd_nm string, "
        "gender string, category_s string, mall_sale_prc bigint, reg_dt timestamp_ntz"
    ),
    "members": (
        "usr_id string, gender string, age int, reg_dt timestamp_ntz, "
        "tier_a string, tier_b string, tier_c string, tier_d string, tier_e string, tier_f string"
    ),
    "market_prices": (
        "board_id bigint, source_file string, trade_date date, grade string, "
        + ", ".join(f"{measure} double" for measure in PRICE_MEASURES)
    ),
    "report_cells": "file_path string, sheet_no int, row_no int, col_no int, cell string",
    "hvac_readings": (
        f"reading_id bigint, building_id bigint, ts timestamp_ntz, outdoor_temp double, {_FLOOR_SENSORS}"
    ),
    "greenhouse_feed": (
        "message_id bigint, gsm_key bigint, controller_id bigint, received_at timestamp_ntz, data string, "
        "control struct<device_no int, event_date string, command string, duration int, actor string, "
        "reason string, client_ip string>"
    ),
    "greenhouse_sites": "entry_id bigint, gsm_key bigint, site_name string, region string, crop string",
    "greenhouse_controllers": (
        "entry_id bigint, controller_id bigint, gsm_key bigint, controller_model string, firmware string"
    ),
    "greenhouse_devices": (
        "entry_id bigint, gsm_key bigint, controller_id bigint, device_no int, device_kind string, "
        "device_name string, nickname string"
    ),
    "vision_files": (
        "path string, modified_at timestamp_ntz, width int, height int, channels int, "
        "pixels array<smallint>, body string"
    ),
    "lookups": (
        "entry_id bigint, list_name string, "
        "company struct<raw string, canonical string>, "
        "brand struct<raw string, canonical string>, "
        "master struct<category string, importer string, brand string, model string, former_model string, "
        "model_group string, body_size string, body_style string, fuel string, segment string, cc string, "
        "price string, lcv string, commercial_type string>, "
        "taxonomy struct<item_code string, brand string, detail string, item_name string>, "
        "fare_class struct<class_value string, class_group string>, "
        "discount struct<year int, discountcode string, peak_season double, low_season double>, "
        "season struct<peak_season_s date, peak_season_e date, low_season_s date, low_season_e date>, "
        "premium_rule struct<year int, startseg string, departureweekday int, weekend int, premium int, "
        "option string>, "
        "holiday struct<holiday_date date, name string>, "
        "device struct<device_no int, actuator string, nickname string>, "
        "base_class struct<label string>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table: a Parquet file or directory named `<name>.parquet`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables."""
    return [read_table(spark, data_dir, name) for name in names]


def get_lookup_table(lookups: DataFrame, name: str) -> DataFrame:
    """Return a manually maintained lookup as a flat table: `entry_id`, which defines its order, and its fields."""
    return lookups.filter(col(name).isNotNull()).select("entry_id", f"{name}.*")
