"""Retail data profiling: row count funnels, activity, loyalty tiers, correlations and code audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    count,
    count_distinct,
    date_format,
    desc,
    isnotnull,
    lit,
    lower,
    stddev_pop,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tablewright.functions.logic import alias_columns, recode
from tablewright.functions.numbers import sum_or_zero
from tablewright.operators.correlation import is_strong_correlation
from tablewright.operators.flag_correlation import attribute_correlations
from tablewright.operators.joins import (
    join_group_columns,
    compare_domains,
    filter_groups,
    prune_to_shared_keys,
    semi_join,
    with_group_aggregates,
)
from tablewright.operators.profiling import (
    activity_profile,
    distinct_profile,
    histogram,
    row_count_funnel,
)
from tablewright.operators.quantiles import value_counts
from tablewright.operators.ranking import top_k
from tablewright.operators.reshape import melt, select_columns, union_all
from tablewright.plans.retail.rules import (
    PROGRAMMES,
    TIERS,
    filter_current_products,
    load_purchases,
    filter_merchandise,
    filter_members_with_known_age,
    exclude_guest_orders,
)
from tablewright.runtime import map_concurrently, materialize
from tablewright.sources.tables import read_table, read_tables

ACTIVITY_THRESHOLDS = (2, 5, 10, 100, 200)
QUANTITY_EDGES = (1, 2, 10, 100, 2**31)
PARENT_BRANDS = {"Jorquist": "Brenvik"}
# A sketch of 2^14 hashes has a standard error of 0.8%.
SKETCH_BITS = 14


def retail_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order, product and member rows remaining after filtering, join key matching and deduplication."""
    orders, products, members = read_tables(
        spark, data_dir, "shop_orders", "products", "members"
    )
    filtered_orders = filter_merchandise(exclude_guest_orders(orders))
    filtered_products = filter_current_products(products)
    matched_orders, matched_dims = prune_to_shared_keys(
        filtered_orders, {"usr_id": members, "prod_cd": filtered_products}
    )
    datasets = {
        "orders": (orders, filtered_orders, matched_orders),
        "products": (products, filtered_products, matched_dims["prod_cd"]),
        "members": (
            members,
            filter_members_with_known_age(members),
            filter_members_with_known_age(matched_dims["usr_id"]),
        ),
    }
    funnels = []
    for dataset, (raw, filtered, matched) in datasets.items():
        stages = {
            "filtered": filtered,
            "matched": matched,
            "distinct": matched.distinct(),
        }
        funnel = row_count_funnel(
            {"raw": raw, **stages}, {stage: ("raw", stage) for stage in stages}
        )
        funnels.append(funnel.select(lit(dataset).alias("dataset"), "*"))
    return union_all(*funnels).withColumnsRenamed(
        {"rows_before": "rows_raw", "rows_after": "rows_left"}
    )


def retail_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile distinct purchases per user and per product, counting how many reach each support threshold."""
    purchases = materialize(
        load_purchases(spark, data_dir)
        .distinct()
        .select("user_id", "item_id")
        .toDF("user", "product")
    )

    def profile_entity(entity: str) -> DataFrame:
        return activity_profile(purchases, entity, ACTIVITY_THRESHOLDS).select(
            lit(entity).alias("entity"), "*"
        )

    return union_all(*map_concurrently(spark, profile_entity, purchases.columns))


def retail_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and unit prices by loyalty programme and tier. An account in two tiers counts in both."""
    purchases = load_purchases(spark, data_dir).distinct()
    buyer_totals = value_counts(
        purchases, ["user_id"], spent=F.sum("prod_prc"), priced=count("prod_prc")
    )
    members = read_table(spark, data_dir, "members").withColumnRenamed(
        "usr_id", "user_id"
    )
    tiers = (
        melt(members, ["user_id"], PROGRAMMES, "programme", "tier")
        .filter(F.col("tier").isin(*TIERS))
        .distinct()
    )
    return (
        buyer_totals.join(tiers, "user_id")
        .groupBy("programme", "tier")
        .agg(
            F.sum("n").alias("n_orders"),
            count("*").alias("n_buyers"),
            F.sum("spent").alias("total_price"),
            try_divide(F.sum("spent"), F.sum("priced")).alias("mean_price"),
        )
    )


def _weighted_accounts(members: DataFrame) -> DataFrame:
    """Reduce distinct member records to at most three rows per account and gender, weighted by `n`.

    The correlation depends only on the count, mean and variance of the ages, which two points one standard
    deviation either side of the mean preserve. This limits join fan-out for accounts with many recorded ages.
    """
    accounts = (
        filter_members_with_known_age(members)
        .distinct()
        .withColumn("aged", isnotnull("age"))
    )
    age_stats = value_counts(
        accounts,
        ["usr_id", "gender", "aged"],
        mean=avg("age"),
        spread=stddev_pop("age"),
    )
    age_stats = age_stats.selectExpr(
        "*", "if(spread > 0, array(mean - spread, mean + spread), array(mean)) AS ages"
    )
    return age_stats.selectExpr(
        "usr_id", "gender", "explode(ages) AS age", "n / size(ages) AS n"
    )


def retail_attribute_correlation(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Join orders to products and members, then correlate quantity, price, age and channel, brand and gender flags."""
    orders, products, members = read_tables(
        spark, data_dir, "shop_orders", "products", "members"
    )
    # Pre-aggregate on the relevant columns so each combination is joined once, weighted by its row count.
    listings = products.distinct().select(
        "prod_cd",
        "color_cd",
        recode("brnd_nm", PARENT_BRANDS).alias("brand"),
        F.col("gender").alias("buy_gender"),
    )
    listings = value_counts(listings, listings.columns).withColumnRenamed(
        "n", "n_listings"
    )
    order_lines = orders.dropna(subset=["usr_id", "prod_cd", "color_cd"]).distinct()
    order_lines = order_lines.withColumnRenamed("ord_channel", "channel")

    numeric_cols = ["prod_qty", "prod_prc", "age"]
    categorical_cols = ["channel", "brand", "buy_gender", "gender"]
    joined = join_group_columns(
        join_group_columns(order_lines, listings, ["prod_cd", "color_cd"]),
        _weighted_accounts(members),
        ["usr_id"],
    )
    joined = joined.selectExpr(
        *numeric_cols, *categorical_cols, "n * n_listings AS weight"
    )
    matrix = attribute_correlations(
        joined, numeric_cols, categorical_cols, "weight"
    ).withColumn("strong", is_strong_correlation(threshold))
    return matrix.withColumnsRenamed(
        {"field_a": "attribute_a", "field_b": "attribute_b"}
    )


def color_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the colour codes in orders and products, both case-sensitively and case-insensitively."""
    orders, products = read_tables(spark, data_dir, "shop_orders", "products")
    codes = compare_domains(
        orders, products, ["color_cd"], ("orders", "products")
    ).filter("color_cd IS NOT NULL")
    codes = codes.withColumnsRenamed(
        {"orders_rows": "order_rows", "products_rows": "product_rows"}
    )
    return with_group_aggregates(
        materialize(codes.withColumn("folded", lower("color_cd"))),
        ["folded"],
        spellings=count("*"),
        known_ignoring_case=bool_or(F.col("product_rows") > 0),
    )


def product_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and case-insensitive distinct values in each string column of the products table."""
    products = read_table(spark, data_dir, "products")
    return distinct_profile(products, select_columns(products, types=StringType))


def order_line_histograms(
    spark: SparkSession, data_dir: str, price_bins: int = 20
) -> DataFrame:
    """Count order lines in equal-width unit price bins, and in quantity bins that separate returns and bulk orders."""
    orders = read_table(spark, data_dir, "shop_orders")
    bins_by_col = {"prod_prc": price_bins, "prod_qty": QUANTITY_EDGES}
    histograms = [
        histogram(orders, col, bins).select(lit(col).alias("field"), "*")
        for col, bins in bins_by_col.items()
    ]
    return union_all(*histograms)


def heavy_buyer_products(
    spark: SparkSession, data_dir: str, min_purchases: int = 100, k: int = 20
) -> DataFrame:
    """Return the top `k` product names by listing count among products ordered by heavy buyers."""
    purchase_counts = materialize(
        value_counts(load_purchases(spark, data_dir).distinct(), ["user_id", "item_id"])
    )
    heavy_buyer_items = filter_groups(
        purchase_counts, ["user_id"], F.sum("n") >= min_purchases
    ).drop("n")
    products = (
        read_table(spark, data_dir, "products").filter("prod_nm IS NOT NULL").distinct()
    )
    listing_counts = value_counts(
        products.withColumnRenamed("prod_cd", "item_id"), ["item_id", "prod_nm"]
    )
    listing_counts = materialize(
        semi_join(listing_counts, heavy_buyer_items, ["item_id"])
    )

    # The buyer count is only a tie-breaker, so compute it just for names with enough listings to reach the top k.
    name_counts = listing_counts.groupBy("prod_nm").agg(F.sum("n").alias("n_listings"))
    candidates = semi_join(
        name_counts, name_counts.orderBy(desc("n_listings")).limit(k), ["n_listings"]
    )
    buyers = join_group_columns(
        heavy_buyer_items,
        join_group_columns(listing_counts, candidates, ["prod_nm"]),
        ["item_id"],
    )
    counts = buyers.groupBy("prod_nm", "n_listings").agg(
        count_distinct("user_id").alias("n_buyers")
    )
    return top_k(counts, [desc("n_listings"), desc("n_buyers"), "prod_nm"], k).select(
        "rank", *counts.columns
    )


def retail_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers, products and baskets per month and overall, in one pass with theta sketches.

    A sketch depends only on the set of values, so duplicates and row order do not affect the estimates.
    """
    source_cols = {"buyers": "usr_id", "product_codes": "prod_cd", "baskets": "ord_no"}
    # Hash the values first, because sketches ignore empty strings.
    hashes = {
        name: when(F.col(col).isNotNull(), xxhash64(col))
        for name, col in source_cols.items()
    }
    monthly = read_table(spark, data_dir, "shop_orders").groupBy(
        trunc(to_date("reg_dt"), "month").alias("month")
    )
    sketches = [
        theta_sketch_agg(hashes[name], SKETCH_BITS).alias(name) for name in source_cols
    ]
    monthly = materialize(monthly.agg(count("*").alias("n_rows"), *sketches))
    overall_aggs = {"period": lit("all"), "n_rows": sum_or_zero("n_rows")}
    overall_aggs |= {name: theta_union_agg(name, SKETCH_BITS) for name in source_cols}
    period = coalesce(date_format("month", "yyyy-MM"), lit("unknown"))
    periods = union_all(
        monthly.withColumn("period", period), monthly.agg(*alias_columns(overall_aggs))
    )
    return periods.select(
        "period",
        "n_rows",
        *[theta_sketch_estimate(name).alias(name) for name in source_cols]
    )
