"""Runnable jobs: each takes a session and the folder holding the tables.

Report jobs read ``grocery_orders`` (and other tables where noted) lazily and
return the report DataFrame; the caller decides whether to show, collect or
write it.  Jobs that write (ingest, publish, merge, history, export, refresh
and the streaming jobs) put their output under :func:`grocerlens.session.work_root`
in a folder named for the job and the source folder, replace any earlier
output there, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grocerlens.operators import (
    as_known,
    baskets,
    category_sequences,
    corrections,
    customers,
    dashboard,
    discount_effect,
    distributions,
    features,
    forecast,
    geography,
    margins,
    name_matches,
    order_waits,
    outliers,
    period_customers,
    products,
    quality,
    report_deltas,
    returning,
    sales_breaks,
    segmentation,
    sketches,
    trends,
)
from grocerlens.plans import export, publish, refresh
from grocerlens.session import work_root
from grocerlens.sources import feed
from grocerlens.sources.tables import (
    BASE_COLUMNS,
    CORRECTIONS,
    FEED,
    ITEMS,
    ORDERS,
    read_city_directory,
    read_corrections,
    read_feed,
    read_order_items,
    read_orders,
)
from grocerlens.streaming import jobs as streams
from grocerlens.streaming import lapses, order_lines
from grocerlens.streaming.sinks import run_until_caught_up


def output_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` writes for the tables in ``data_dir``: stable across reruns, distinct per source."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{tag}"


# -- ingest, validate, publish, corrections ---------------------------------


def run_ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "ingest_order_files", data_dir)
    return publish.ingest_order_files(read_feed(spark, data_dir), f"{out}/orders", f"{out}/quarantine")


def run_quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantined_lines(feed.parse_feed_lines(read_feed(spark, data_dir)))


def run_feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_file_summary(read_feed(spark, data_dir))


def run_validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_orders(read_orders(spark, data_dir))


def run_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.enrich_orders(read_orders(spark, data_dir))


def run_customer_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_last_order(read_orders(spark, data_dir))


def run_publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "publish_orders", data_dir)
    return publish.publish_orders(read_orders(spark, data_dir), f"{out}/orders", f"{out}/conflicts")


def run_merge_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders, bring that table up to date with the change feed, and return its order fields."""
    run_publish_orders(spark, data_dir)
    published = f"{output_folder(spark, 'publish_orders', data_dir)}/orders"
    staging = output_folder(spark, "merge_order_corrections", data_dir)
    return publish.merge_into_published(read_corrections(spark, data_dir), published, staging).select(*BASE_COLUMNS)


def run_order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "order_version_history", data_dir)
    history = corrections.order_version_history(read_orders(spark, data_dir), read_corrections(spark, data_dir))
    history.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.sales_restatement(read_orders(spark, data_dir), read_corrections(spark, data_dir))


def run_orders_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_known.orders_as_known(read_orders(spark, data_dir), read_corrections(spark, data_dir))


def run_report_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the loaded orders' totals, add the corrections to them, and return what each day of corrections moved."""
    out = output_folder(spark, "report_deltas", data_dir)
    loaded = read_orders(spark, data_dir)
    report_deltas.city_month_totals(corrections.keyed_orders(loaded)).write.mode("overwrite").parquet(f"{out}/loaded")
    deltas = report_deltas.report_deltas(loaded, read_corrections(spark, data_dir))
    report_deltas.update_totals(deltas, out)
    return spark.read.schema(deltas.schema).parquet(f"{out}/deltas").select(deltas.columns)


def run_time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_waits.time_to_next_order(read_orders(spark, data_dir))


def run_category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_sequences.category_sequences(read_orders(spark, data_dir))


def run_customer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_matches.customer_name_matches(read_orders(spark, data_dir))


def run_export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "export_reports", data_dir)
    return export.export_bi_reports(read_orders(spark, data_dir), out)


def run_refresh_order_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "refresh_order_analytics", data_dir)
    return refresh.refresh_order_analytics(
        read_orders(spark, data_dir), read_feed(spark, data_dir), read_corrections(spark, data_dir), out
    )


def run_city_region_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.city_region_conformance(read_orders(spark, data_dir), read_city_directory(spark, data_dir))


def run_city_region_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.city_region_repair(read_orders(spark, data_dir), read_city_directory(spark, data_dir))


# -- streaming ---------------------------------------------------------------


def run_stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "stream_feed_ingest", data_dir)
    queries = streams.start_feed_ingest(
        spark, streams.table_landing(spark, data_dir, FEED), f"{out}/out", f"{out}/checkpoint"
    )
    for query in queries:
        run_until_caught_up(query)
    return streams.read_ingested_orders(spark, f"{out}/out")


def run_stream_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "stream_order_corrections", data_dir)
    query = streams.start_corrections(
        spark, streams.table_landing(spark, data_dir, CORRECTIONS), f"{out}/log", f"{out}/checkpoint"
    )
    run_until_caught_up(query)
    return streams.current_orders(read_orders(spark, data_dir), f"{out}/log")


def run_stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "stream_daily_sales", data_dir)
    query = streams.start_daily_sales(
        spark, streams.table_landing(spark, data_dir, ORDERS), f"{out}/log", f"{out}/checkpoint"
    )
    run_until_caught_up(query)
    return streams.read_daily_sales(spark, f"{out}/log")


def run_stream_customer_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "stream_customer_last_order", data_dir)
    query = streams.start_customer_last_order(
        spark, streams.table_landing(spark, data_dir, ORDERS), f"{out}/log", f"{out}/checkpoint"
    )
    run_until_caught_up(query)
    return streams.read_customer_last_order(spark, f"{out}/log")


def run_stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "stream_order_lines", data_dir)
    landings = [streams.table_landing(spark, data_dir, name) for name in (ORDERS, ITEMS)]
    run_until_caught_up(order_lines.start_order_lines(spark, *landings, f"{out}/log", f"{out}/checkpoint"))
    return order_lines.read_order_lines(spark, f"{out}/log")


def run_stream_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_folder(spark, "stream_lapsed_customers", data_dir)
    landing = streams.table_landing(spark, data_dir, ORDERS)
    run_until_caught_up(lapses.start_lapsed_customers(spark, landing, f"{out}/out", f"{out}/checkpoint"))
    return lapses.read_lapsed_customers(spark, f"{out}/out")


# -- profiling ---------------------------------------------------------------


def run_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_count(read_orders(spark, data_dir))


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(read_orders(spark, data_dir))


def run_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_range(read_orders(spark, data_dir))


def run_null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_key_check(read_orders(spark, data_dir))


def run_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_overview(read_orders(spark, data_dir))


def run_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(read_orders(spark, data_dir))


def run_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_counts(read_orders(spark, data_dir))


def run_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_distribution(read_orders(spark, data_dir))


def run_region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.region_distribution(read_orders(spark, data_dir))


def run_recency_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.recency_leaders(read_orders(spark, data_dir))


def run_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feature_summary(read_orders(spark, data_dir))


def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(read_orders(spark, data_dir))


# -- distributions -----------------------------------------------------------


def run_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.sales_summary(read_orders(spark, data_dir))


def run_whale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.whale_orders(read_orders(spark, data_dir))


def run_margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.margin_histogram(read_orders(spark, data_dir))


# -- products ----------------------------------------------------------------


def run_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_profile(read_orders(spark, data_dir))


def run_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_performance(read_orders(spark, data_dir))


def run_top_subcategories_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_subcategories_by_margin(read_orders(spark, data_dir))


def run_worst_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.worst_subcategories(read_orders(spark, data_dir))


def run_lowest_margin_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.lowest_margin_subcategories(read_orders(spark, data_dir))


def run_margin_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.margin_stars(read_orders(spark, data_dir))


def run_category_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_strategy(read_orders(spark, data_dir))


def run_low_margin_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.low_margin_traps(read_orders(spark, data_dir))


# -- margins and discounts ---------------------------------------------------


def run_discount_margin_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.discount_margin_range(read_orders(spark, data_dir))


def run_discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.discount_margin(read_orders(spark, data_dir))


def run_discount_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.discount_ticket(read_orders(spark, data_dir))


def run_discount_tier_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.discount_tier_elasticity(read_orders(spark, data_dir))


def run_low_margin_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.low_margin_health(read_orders(spark, data_dir))


def run_overall_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.overall_margin(read_orders(spark, data_dir))


def run_discount_pilot(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.discount_pilot(read_orders(spark, data_dir))


def run_discount_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.discount_erosion(read_orders(spark, data_dir))


# -- geography ---------------------------------------------------------------


def run_region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.region_volume(read_orders(spark, data_dir))


def run_top_cities_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.top_cities_by_orders(read_orders(spark, data_dir))


def run_region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.region_performance(read_orders(spark, data_dir))


def run_top_cities_by_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.top_cities_by_order_value(read_orders(spark, data_dir))


def run_top_cities_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.top_cities_by_sales(read_orders(spark, data_dir))


def run_region_profit_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.region_profit_per_order(read_orders(spark, data_dir))


def run_city_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.city_opportunity(read_orders(spark, data_dir))


def run_city_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.city_margin(read_orders(spark, data_dir))


def run_city_margin_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.city_margin_gap(read_orders(spark, data_dir))


# -- trends ------------------------------------------------------------------


def run_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_sales(read_orders(spark, data_dir))


def run_yearly_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yearly_sales_index(read_orders(spark, data_dir))


def run_seasonal_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.seasonal_peaks(read_orders(spark, data_dir))


def run_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yoy_growth(read_orders(spark, data_dir))


def run_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.peak_months(read_orders(spark, data_dir))


def run_monthly_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_time_series(read_orders(spark, data_dir))


def run_monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.monthly_sales_forecast(read_orders(spark, data_dir))


# -- customers ---------------------------------------------------------------


def run_top_customers_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_by_profit(read_orders(spark, data_dir))


def run_loyal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.loyal_customers(read_orders(spark, data_dir))


def run_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_risk(read_orders(spark, data_dir))


def run_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segments(read_orders(spark, data_dir))


def run_rfm_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segment_totals(read_orders(spark, data_dir))


def run_rfm_winback(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_winback(read_orders(spark, data_dir))


def run_winback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.winback_targets(read_orders(spark, data_dir))


def run_customer_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_inactivity(read_orders(spark, data_dir))


def run_folded_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.folded_customer_totals(read_orders(spark, data_dir))


def run_customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(read_orders(spark, data_dir))


def run_customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.customer_value_clusters(read_orders(spark, data_dir))


def run_customer_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return returning.customer_return_scores(read_orders(spark, data_dir))


def run_customers_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts the summary with all orders but those of the latest month, adds these, and answers from the summary alone."""
    orders, summary = read_orders(spark, data_dir), output_folder(spark, "customers_in_any_period", data_dir)
    latest = orders.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    period_customers.add_to_summary(orders.where(F.col("order_date") < latest.replace(day=1)), summary, start_anew=True)
    period_customers.add_to_summary(orders.where(F.col("order_date") >= latest.replace(day=1)), summary)
    return period_customers.yearly_customers_by_month(spark.read.parquet(summary))


# -- baskets -----------------------------------------------------------------


def run_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_bundles(read_order_items(spark, data_dir))


def run_category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.category_bundles(read_order_items(spark, data_dir))


def run_basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_profile(read_orders(spark, data_dir), read_order_items(spark, data_dir))


def run_festive_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.festive_stock_plan(read_orders(spark, data_dir), read_order_items(spark, data_dir))


# -- unusual orders and changes ----------------------------------------------


def run_order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.order_outliers(read_orders(spark, data_dir))


def run_discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_effect.discount_effect(read_orders(spark, data_dir))


def run_sales_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_breaks.sales_breaks(read_orders(spark, data_dir))


# -- dashboard and sketches --------------------------------------------------


def run_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.executive_summary(read_orders(spark, data_dir))


def run_master_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.master_dashboard(read_orders(spark, data_dir))


def run_approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers(read_orders(spark, data_dir))


def run_approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_sales_quartiles(read_orders(spark, data_dir))


def run_approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_customers(read_orders(spark, data_dir))
