"""Order-book jobs compared with plain-SQL statements of their results."""

import pytest

from orderlens.plans import book, sql_statements
from tests.compare import check_against_sql

# job name -> name of the SQL statement that states its result
CASES = {
    "dedup_orders": "dedup_orders",
    "dedup_orders_float_prices": "dedup_orders_float_prices",
    "load_report": "load_report",
    "two_sided_summary": "two_sided_summary",
    "store_summary_for_lookup": "two_sided_summary",
    "station_summary": "station_summary",
    "region_type_summary": "region_type_summary",
    "type_price_index": "type_price_index",
    "region_order_value": "region_order_value",
    "book_depth_levels": "book_depth_levels",
    "depth_within_band": "depth_within_band",
    "top_types_by_turnover": "top_types_by_turnover",
    "cheapest_sources_per_type": "cheapest_sources_per_type",
    "top_margins_per_region": "top_margins_per_region",
    "hub_volume_share": "hub_volume_share",
    "cross_system_arbitrage": "cross_system_arbitrage",
    "regional_price_dispersion": "regional_price_dispersion",
    "type_median_price": "type_median_price",
    "price_outlier_orders": "price_outlier_orders",
    "unknown_reference_orders": "unknown_reference_orders",
    "catalogue_integrity": "catalogue_integrity",
}


@pytest.mark.parametrize("job", ["two_sided_summary", "dedup_orders", "load_report", "hub_volume_share"])
def test_job_matches_sql_at_scale(spark, sf001, job):
    df = getattr(book, job)(spark, sf001)
    check_against_sql(df, sf001, sql_statements.statement(CASES[job]))


@pytest.mark.parametrize("job,sql", [
    ("lookup_system_summary", "LOOKUP_SYSTEM_SUMMARY_SQL"),
    ("lookup_item_in_system", "LOOKUP_ITEM_IN_SYSTEM_SQL"),
    ("lookup_region_summary", "LOOKUP_REGION_SUMMARY_SQL"),
    ("lookup_item_in_region", "LOOKUP_ITEM_IN_REGION_SQL"),
])
def test_lookups_match_sql(spark, odd, job, sql):
    from orderlens.plans import lookups
    check_against_sql(getattr(lookups, job)(spark, odd), odd, getattr(lookups, sql))
