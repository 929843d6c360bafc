"""Every job with reference SQL returns exactly the SQL's rows at sf0.01."""

import pytest

from shoplake.plans import jobs, upkeep
from shoplake.plans.oracle_sql import oracle_queries
from tests.compare import duck, rows, sql_rows

JOBS = {
    "read_lake_batches": jobs.raw_purchases,
    "conform_users": jobs.typed_users,
    "conform_categories": jobs.typed_categories,
    "conform_products": jobs.typed_products,
    "conform_purchases": jobs.typed_purchases,
    "conform_purchase_items": jobs.typed_purchase_items,
    "conform_reviews": jobs.typed_reviews,
    "dedupe_versions": jobs.newest_user_images,
    "user_history": jobs.user_history,
    "category_history": jobs.category_history,
    "product_history": jobs.product_history,
    "purchase_history": jobs.purchase_history,
    "purchase_item_history": jobs.purchase_item_history,
    "review_history": jobs.review_history,
    "scd1_reviews": jobs.current_reviews,
    "scd2_users": jobs.user_dimension,
    "scd2_categories": jobs.category_dimension,
    "integrated_products": jobs.product_versions_with_categories,
    "scd2_products": jobs.product_dimension,
    "purchase_data": jobs.purchase_fact,
    "purchase_data_latest": jobs.latest_purchase_fact,
    "products_summary": jobs.product_summary,
    "daily_sales": jobs.daily_sales_series,
    "monthly_sales": jobs.monthly_sales_series,
    "category_daily_sales": jobs.category_sales_series,
    "bought_together": jobs.products_bought_together,
    "sales_restatements": jobs.restated_sales,
    "category_sales": jobs.category_sales_by_month,
    "customer_cohorts": jobs.cohort_report,
    "review_quality": jobs.review_report,
    "reconcile_spend": jobs.spend_reconciliation,
    "extract_created_rows": jobs.extract_created_rows,
    "rows_after_high_water": jobs.purchases_after_high_water,
    "cart_lines": jobs.shop_cart_lines,
    "cart_totals": jobs.shop_cart_totals,
    "checkout_preview": jobs.shop_checkout_preview,
    "delivery_details": jobs.shop_delivery_details,
    "product_ratings": jobs.shop_product_ratings,
    "product_star_breakdown": jobs.shop_star_breakdown,
    "category_bestsellers": jobs.shop_category_bestsellers,
    "latest_reviews": jobs.shop_latest_reviews,
    "review_pages": jobs.shop_review_pages,
    "order_history": jobs.shop_order_history,
    "active_categories": jobs.shop_active_categories,
    "category_descendants": jobs.shop_category_descendants,
    "null_checks": jobs.warehouse_null_checks,
    "duplicate_key_checks": jobs.warehouse_duplicate_keys,
    "quality_report": jobs.warehouse_quality_report,
    "domain_rule_violations": jobs.shop_rule_violations,
    "orphan_references": jobs.shop_orphan_references,
    "replay_carts": jobs.request_cart_replay,
    "check_stock": jobs.request_stock_check,
    "owned_requests": jobs.request_ownership,
    "extract_changed_rows": jobs.extract_changed_purchases,
    "extract_page": jobs.extract_purchase_page,
    "flatten_api_pages": jobs.flatten_purchase_pages,
    "warehouse_build": jobs.build_all,
    "publish_views": jobs.published_views,
    "export_csv": jobs.exported_views,
    "remove_cancelled_orders": upkeep.remove_cancelled_orders,
    "assign_round_robin": jobs.items_to_products_round_robin,
    "forecast_training_set": jobs.forecast_features,
    "naive_forecast_metrics": jobs.forecast_naive_metrics,
    "sequence_windows": jobs.forecast_sequences,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, sf001, con, name):
    assert name in JOBS, f"no job registered for {name}"
    df = JOBS[name](spark, sf001)
    assert rows(df) == sql_rows(con, oracle_queries()[name], df.columns)
