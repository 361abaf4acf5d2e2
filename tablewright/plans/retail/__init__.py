"""Online retail: build recommender datasets, profiles and recommendations from raw orders, products and members."""

from tablewright.plans.retail import profiles

JOBS = (
    profiles.retail_loss_funnel,
    profiles.retail_activity_profile,
    profiles.retail_tier_summary,
    profiles.retail_attribute_correlation,
    profiles.color_code_audit,
    profiles.product_column_profile,
    profiles.order_line_histograms,
    profiles.heavy_buyer_products,
    profiles.retail_distinct_approx,
)
