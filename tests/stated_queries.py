"""Map each built-in query that can be expressed in SQL to its reference SQL."""

from salesmart.queries import (
    audits,
    audits_sql,
    database,
    database_sql,
    estimates,
    estimates_sql,
    feed,
    feed_sql,
    files,
    files_sql,
    loads,
    loads_sql,
    models,
    models_sql,
    runs,
    runs_sql,
    sales,
    sales_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    loads.daily_order_load: loads_sql.FACT_AFTER_ONE_DAY,
    loads.backfill_order_fact: loads_sql.FACT_AFTER_BACKFILL,
    loads.backfill_daily_summary: loads_sql.SUMMARY_AFTER_BACKFILL,
    loads.stage_order_fact: loads_sql.FACT_LINES,
    loads.stage_daily_summary: loads_sql.BATCH_SUMMARIES,
    loads.load_staged_batches: loads_sql.FACT_AFTER_LOAD,
    loads.load_batch: loads_sql.RUN_LOG_AFTER_LOAD,
    loads.resume_unfinished_loads: loads_sql.RESUMED_RUNS,
    loads.load_validated_batches: loads_sql.FACT_AFTER_GUARDED_LOAD,
    loads.validate_staged_batches: loads_sql.CHECK_RESULTS,
    loads.rebuild_daily_summary: loads_sql.REBUILT_SUMMARY,
    loads.refresh_touched_summary_dates: loads_sql.REFRESHED_SUMMARY,
    loads.repair_unmatched_lines: loads_sql.REPAIRED_LINES,
    feed.read_order_feed: feed_sql.TYPED_FEED,
    feed.clean_order_lines: feed_sql.CLEAN_LINES,
    feed.quarantine_rejected_lines: feed_sql.REJECTED_ROWS,
    feed.feed_file_stats: feed_sql.FILE_STATS,
    feed.batch_row_accounting: feed_sql.ROW_ACCOUNTING,
    feed.batch_quality_profile: feed_sql.BATCH_QUALITY,
    feed.conflicting_deliveries: feed_sql.CONFLICTING_DELIVERIES,
    feed.late_arrival_report: feed_sql.LATE_ARRIVALS,
    feed.line_version_history: feed_sql.LINE_VERSIONS,
    feed.orphan_key_report: feed_sql.ORPHAN_KEYS,
    feed.export_orders_csv: feed_sql.EXPORTED_LINES,
    database.db_extract_customers: database_sql.CUSTOMER_ATTRIBUTES,
    database.db_extract_products: database_sql.PRODUCT_ATTRIBUTES,
    database.db_upsert_fact: loads_sql.FACT_AFTER_LOAD,
    database.db_replace_summary_dates: database_sql.SUMMARY_AFTER_LOAD,
    database.db_daily_load: database_sql.FACT_AFTER_FIRST_DAY,
    database.scan_customers_jdbc: database_sql.CUSTOMER_DIMENSION,
    database.scan_products_jdbc: database_sql.PRODUCT_DIMENSION,
    database.scan_price_list: database_sql.PRICE_LIST,
    database.sink_jdbc_overwrite: database_sql.SUMMARY_AFTER_REBUILD,
    database.sink_jdbc_append: steps_sql.LOG_AFTER_STARTS,
    database.sink_jdbc_upsert: database_sql.FACT_AFTER_STAGED_LOAD,
    database.sink_jdbc_replace_date: loads_sql.SUMMARY_AFTER_BACKFILL,
    files.scan_orders_csv: files_sql.FEED_TEXT,
    files.sink_orders_csv: files_sql.COMPACTED_FEED,
    files.scan_staged_parquet: files_sql.STAGED_LINES,
    files.sink_fact_parquet: steps_sql.LOADABLE_LINES,
    files.sink_summary_parquet: files_sql.STAGED_SUMMARIES,
    runs.apply_run_events: runs_sql.LOG_AFTER_EVENTS,
    runs.plan_reruns: runs_sql.DATES_TO_RERUN,
    runs.run_health_report: runs_sql.RUN_HEALTH,
    runs.run_lineage_audit: runs_sql.RUN_LINEAGE,
    audits.upsert_change_report: audits_sql.UPSERT_PREVIEW,
    audits.reconcile_feed_to_warehouse: audits_sql.FEED_WAREHOUSE_RECONCILIATION,
    audits.reconcile_summary_to_fact: audits_sql.SUMMARY_FACT_RECONCILIATION,
    audits.audit_fact_measures: audits_sql.MEASURE_MISMATCHES,
    audits.audit_dimensions: audits_sql.DIMENSION_ISSUES,
    audits.restate_margins: audits_sql.RESTATED_MARGINS,
    audits.price_outlier_lines: audits_sql.PRICE_OUTLIERS,
    audits.suspect_sales_report: audits_sql.SUSPECT_SALES,
    sales.order_totals: sales_sql.ORDER_TOTALS,
    sales.monthly_sales_cube: sales_sql.MONTHLY_CUBE,
    sales.channel_tier_sales: sales_sql.REVENUE_BY_TIER_AND_CHANNEL,
    sales.rolling_category_sales: sales_sql.ROLLING_SALES,
    sales.top_products_by_category: sales_sql.BEST_SELLERS,
    sales.product_abc_classes: sales_sql.ABC_CLASSES,
    sales.discount_margin_report: sales_sql.DISCOUNT_BANDS,
    sales.basket_product_pairs: sales_sql.PRODUCT_PAIRS,
    sales.customer_value_scores: sales_sql.VALUE_SCORES,
    sales.cohort_retention: sales_sql.COHORT_RETENTION,
    sales.customer_tier_history: sales_sql.TIER_HISTORY,
    streams.stream_feed_ingest: streams_sql.DISTINCT_DELIVERIES,
    streams.stream_fact_upsert: streams_sql.CURRENT_LINES,
    streams.stream_daily_summary: streams_sql.CURRENT_SUMMARY,
    streams.stream_feed_quality: streams_sql.FILE_QUALITY,
    streams.stream_run_status: streams_sql.RUN_STATUS,
    estimates.approx_hot_keys: estimates_sql.HOT_KEYS,
    models.price_elasticity: models_sql.PRICE_ELASTICITY,
    steps.cast_ids: steps_sql.TYPED_IDS,
    steps.cast_measures: steps_sql.TYPED_MEASURES,
    steps.parse_order_date: steps_sql.RAW_DATE_COUNTS,
    steps.batch_date_from_path: steps_sql.FILE_BATCHES,
    steps.feed_stats: steps_sql.FEED_TOTALS,
    steps.filter_required: steps_sql.COMPLETE_ROWS,
    steps.filter_positive: steps_sql.POSITIVE_ROWS,
    steps.dedup_latest: steps_sql.LATEST_DELIVERIES,
    steps.join_customers: steps_sql.LINES_WITH_CUSTOMERS,
    steps.join_products: steps_sql.LINES_WITH_PRODUCTS,
    steps.gross_revenue: steps_sql.LINE_REVENUES,
    steps.gross_margin: steps_sql.LINE_MARGINS,
    steps.margin_pct: steps_sql.LINE_MARGIN_PERCENTS,
    steps.build_fact: loads_sql.FACT_LINES,
    steps.project_fact: steps_sql.CURRENT_FACT,
    steps.daily_category_sales: streams_sql.CURRENT_SUMMARY,
    steps.agg_order_count: steps_sql.DAILY_ORDERS,
    steps.agg_units_sold: steps_sql.DAILY_UNITS,
    steps.agg_revenue_margin: steps_sql.DAILY_REVENUE_AND_MARGIN,
    steps.agg_avg_order_value: steps_sql.DAILY_MEAN_LINE_REVENUE,
    steps.preview_fact: steps_sql.FIRST_STAGED_LINES,
    steps.count_rows: steps_sql.STAGED_ROW_COUNTS,
    steps.quality_profile: steps_sql.STAGED_QUALITY,
    steps.filter_order_date: steps_sql.ON_TIME_LINES,
    steps.check_not_empty: steps_sql.NOT_EMPTY_RESULTS,
    steps.check_revenue_non_negative: steps_sql.REVENUE_CHECK_RESULTS,
    steps.check_margin_range: steps_sql.MARGIN_CHECK_RESULTS,
    steps.validate_batch: steps_sql.FIRST_FAILURES,
    steps.conform_warehouse_types: steps_sql.LOADABLE_LINES,
    steps.stamp_run_id: steps_sql.LINES_WITH_NEW_RUN_IDS,
    steps.upsert_fact: loads_sql.FACT_AFTER_LOAD,
    steps.replace_summary_date: database_sql.SUMMARY_AFTER_LOAD,
    steps.insert_if_absent: steps_sql.LOG_AFTER_STARTS,
    steps.update_by_key: steps_sql.LOG_AFTER_ENDS,
    steps.run_log: steps_sql.LOG_FROM_EVENTS,
}
