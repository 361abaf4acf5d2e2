"""Retail business rules for filtering orders, products and members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.logic import any_of, is_true
from tablewright.functions.text import split_fixed_width
from tablewright.operators.ranking import drop_most_frequent_key
from tablewright.sources.tables import read_table

# Fixed-width product code fields as inclusive (start, end) positions, and the year codes of the current range.
CODE_LAYOUT = {"brand": (1, 1), "year": (2, 2), "item_code": (7, 8)}
CURRENT_YEARS = ("0", "M", "N", "O")

# Product codes in orders, and the item name, that identify non-merchandise rows.
NON_MERCHANDISE_PREFIXES = ("Y", "TK")
INVALID_CODE = "2800"
TICKET = "TICKET"

UNKNOWN_AGE = 2022
TAG_SEPARATORS = "[,/|]"
PROGRAMMES = ("tier_a", "tier_b", "tier_c", "tier_d", "tier_e", "tier_f")
TIERS = ("bronze", "silver", "gold", "vip")


def exclude_guest_orders(orders: DataFrame) -> DataFrame:
    """Drop the shared guest account, identified as the user with the most rows, from the raw orders."""
    return drop_most_frequent_key(orders, "usr_id")


def extract_purchases(orders: DataFrame) -> DataFrame:
    """Return non-guest order lines with a non-null user, product and order date."""
    return exclude_guest_orders(orders).filter(
        "usr_id IS NOT NULL AND prod_cd IS NOT NULL AND reg_dt IS NOT NULL"
    )


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases from the raw orders table, renaming the user and product keys to `user_id` and `item_id`."""
    purchases = extract_purchases(read_table(spark, data_dir, "shop_orders"))
    return purchases.withColumnsRenamed({"usr_id": "user_id", "prod_cd": "item_id"})


def filter_merchandise(orders: DataFrame) -> DataFrame:
    """Drop order lines with a non-merchandise (e.g. ticket) or invalid product code. Null codes are kept."""
    code = col("prod_cd")
    return orders.filter(
        ~is_true(
            any_of(map(code.startswith, NON_MERCHANDISE_PREFIXES))
            | (code == INVALID_CODE)
        )
    )


def filter_current_products(products: DataFrame) -> DataFrame:
    """Return the listings in the current product range, excluding tickets."""
    year_code = split_fixed_width("prod_cd", CODE_LAYOUT)["year"]
    return products.filter(
        ~col("item_nm").eqNullSafe(TICKET) & year_code.isin(*CURRENT_YEARS)
    )


def filter_members_with_known_age(members: DataFrame) -> DataFrame:
    """Drop members whose age is the sentinel value for an unknown birth year. Null ages are kept."""
    return members.filter(~col("age").eqNullSafe(UNKNOWN_AGE))
