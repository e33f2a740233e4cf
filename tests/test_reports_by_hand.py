"""Test each report on small boundary-case inputs against hand-calculated results.

Unless overridden, an order line has quantity 2, unit price 30 and unit cost 12, giving revenue 60 and margin 36.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from salesmart.queries import audits, feed, runs, sales
from tests.helpers import (
    DAY,
    LAST_MONTH,
    NEXT_DAY,
    assert_same_rows,
    make_fact_row,
    make_raw_row,
    write_snapshot,
)

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)
NOON = datetime(2026, 6, 1, 12)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            query(spark, write_snapshot(tmp_path, **tables)).collect(), expected
        )

    return assert_query_result


def lines(*row_overrides):
    """Build one fact row per dict of overrides, with order_item_id numbered from 1."""
    return [
        make_fact_row(order_item_id=id_) | overrides
        for id_, overrides in enumerate(row_overrides, 1)
    ]


def delivered(dt, **overrides):
    return make_raw_row(source_path=f"inbox/dt={dt}/orders.csv", **overrides)


def make_run_log_row(run_id, status, **overrides):
    return {
        "run_id": run_id,
        "dag_id": "daily",
        "execution_date": MAY,
        "started_at": NOON,
        "status": status,
    } | overrides


def date_at_offset(days):
    return DAY + timedelta(days)


def test_upsert_change_report(check):
    staged_rows = lines(
        {"etl_run_id": "other", "gross_revenue": 60.004},
        {"order_date": NEXT_DAY, "gross_revenue": 60.005, "channel": None},
        {},
        {"dt": NEXT_DAY, "gross_revenue": 1e16},
    )
    expected = [
        (1, DAY, "unchanged", None, DAY, 0.0),
        (2, DAY, "update", "order_date,gross_revenue,channel", DAY, 0.01),
        (3, DAY, "insert", None, None, 60.0),
    ]
    check(
        audits.upsert_change_report,
        expected,
        staged_order_items=staged_rows,
        fact_order_items=lines({}, {}),
    )


def test_reconcile_feed_to_warehouse(check):
    feed_rows = [
        delivered(DAY, quantity="9"),
        *(delivered(NEXT_DAY, order_item_id=id_) for id_ in "123"),
    ]
    fact_rows = lines({}, {"channel": "Web", "gross_revenue": 5}, {"order_item_id": 4})
    expected = [(DAY, 3, 1, 1, 1, 180.0, 65.0)]
    check(
        audits.reconcile_feed_to_warehouse,
        expected,
        order_feed=feed_rows,
        fact_order_items=fact_rows,
    )


def test_reconcile_summary_to_fact(check):
    base_row = {
        "summary_date": DAY,
        "order_count": 1,
        "units_sold": 2,
        "gross_revenue": 60,
        "gross_margin": 36,
    }
    summary_rows = [
        base_row,
        base_row,
        base_row | {"product_category": "Books", "gross_margin": None},
    ]
    fact_rows = lines({"product_category": None, "customer_country": None}, {}, {})
    expected = [
        (DAY, None, None, 2, 1, 1, 2, 60.0, 36.0),
        (DAY, "Books", None, 1, 0, 1, 2, 60.0, 0.0),
        (DAY, "books", "NO", 0, 2, -1, -4, -120.0, -72.0),
    ]
    check(
        audits.reconcile_summary_to_fact,
        expected,
        daily_category_sales=summary_rows,
        fact_order_items=fact_rows,
    )


def test_audit_fact_measures(check):
    no_cost = {"unit_cost": None, "gross_margin": None, "margin_pct": None}
    half_cent = no_cost | {"quantity": 1, "unit_price": Decimal("1.005")}
    fact_rows = lines(
        {},
        half_cent | {"gross_revenue": Decimal("1.01")},
        half_cent | {"gross_revenue": 1},
        {"margin_pct": None},
    )
    expected = [
        (3, 1.0, 1.01, None, None, None, None),
        (4, 60.0, 60.0, 36.0, 36.0, None, 60.0),
    ]
    check(audits.audit_fact_measures, expected, fact_order_items=fact_rows)


def test_audit_dimensions(check):
    customers = [
        dict(zip(("customer_id", "email", "customer_tier", "country"), row))
        for row in [
            (1, "a@x", "gold", "NA"),
            (2, " A@X", "Gold", "no"),
            (3, " ", None, "NO"),
            (4, "", "gold", "NOR"),
        ]
    ]
    products = [
        dict(zip(("product_id", "sku", "category", "unit_cost", "list_price"), row))
        for row in [
            (1, "s", "home", 5, 5),
            (2, "S", "home ", 5, 4),
            (3, None, "home", 0, None),
        ]
    ]
    customer_issues = [
        (1, "shared_email"),
        (2, "shared_email"),
        (2, "bad_tier"),
        (2, "bad_country"),
        (3, "bad_tier"),
    ]
    product_issues = [
        (1, "shared_sku"),
        (2, "shared_sku"),
        (2, "bad_category"),
        (2, "price_below_cost"),
        (3, "bad_cost"),
    ]
    expected = [
        ("customer", *issue) for issue in [*customer_issues, (4, "bad_country")]
    ]
    expected += [("product", *issue) for issue in product_issues]
    check(
        audits.audit_dimensions,
        expected,
        shop_customers=customers,
        shop_products=products,
    )


def test_restate_margins(check):
    fact_rows = lines(
        {},
        {"product_id": 2},
        {"gross_margin": None},
        {"product_id": 3, "order_date": LAST_MONTH},
    )
    products = [
        {"product_id": 1, "unit_cost": 12},
        {"product_id": 2, "unit_cost": Decimal("19.9975")},
    ]
    expected = [
        (MAY, "books", 1, 0, 0, None, None, None),
        (JUNE, "books", 3, 2, 1, 72.0, 56.01, -15.99),
    ]
    check(
        audits.restate_margins,
        expected,
        fact_order_items=fact_rows,
        shop_products=products,
    )


def test_price_at_exactly_half_or_twice_median_is_not_an_outlier(check):
    prices = {
        1: ["4.9999", "5", "9", "11", "20", "20.0001"],
        2: ["1", "10", "10", "99"],
    }
    fact_rows = lines(
        *(
            {"product_id": id_, "unit_price": Decimal(price)}
            for id_ in prices
            for price in prices[id_]
        )
    )
    expected = [(1, 1, 4.9999, 10.0, "low"), (6, 1, 20.0001, 10.0, "high")]
    check(audits.price_outlier_lines, expected, fact_order_items=fact_rows)


def test_suspect_sales_report(check):
    fact_rows = lines(
        {"gross_margin": 0},
        {"customer_id": 2, "gross_margin": -1},
        {"customer_id": 2, "product_id": 2},
    )
    customers = [
        {"customer_id": 1, "signup_date": DAY},
        {"customer_id": 2, "signup_date": NEXT_DAY, "is_active": False},
    ]
    expected = [
        (JUNE, "before_signup", 2, 1, 120.0),
        (JUNE, "discontinued_product", 1, 1, 60.0),
        (JUNE, "inactive_customer", 2, 1, 120.0),
        (JUNE, "sold_at_loss", 1, 1, 60.0),
    ]
    dimension_tables = {
        "shop_customers": customers,
        "shop_products": [{"product_id": 2, "is_discontinued": True}],
    }
    check(
        audits.suspect_sales_report,
        expected,
        fact_order_items=fact_rows,
        **dimension_tables,
    )


def test_order_totals(check):
    fact_rows = lines(
        {"channel": None},
        {"customer_id": 0, "gross_margin": None},
        {"order_id": 11, "gross_margin": None},
    )
    expected = [
        (10, DAY, 1, None, 2, 1, 4, 120.0, 36.0, True),
        (11, DAY, 1, "web", 1, 1, 2, 60.0, None, False),
    ]
    check(sales.order_totals, expected, fact_order_items=fact_rows)


def test_cube_distinguishes_null_category_from_subtotal(check):
    category_metrics = (1, 1, 2, 60.0, 36.0)
    total_metrics = (1, 1, 4, 120.0, 72.0)
    expected = [
        row
        for level, month, country in [
            (0, JUNE, "NO"),
            (1, JUNE, None),
            (4, None, "NO"),
            (5, None, None),
        ]
        for row in [
            (level, month, "books", country, *category_metrics),
            (level, month, None, country, *category_metrics),
            (level + 2, month, None, country, *total_metrics),
        ]
    ]
    check(
        sales.monthly_sales_cube,
        expected,
        fact_order_items=lines({}, {"product_category": None}),
    )


def test_growth_requires_previous_calendar_month(check):
    fact_rows = lines(
        {"order_date": date(2026, 3, 31)},
        {"order_date": LAST_MONTH, "channel": " MOBILE "},
        {"channel": "store"},
        {"channel": None, "gross_revenue": 30},
    )
    expected = [
        (date(2026, 3, 1), "gold", 60.0, 0.0, 0.0, 0.0, 60.0, None),
        (MAY, "gold", 0.0, 60.0, 0.0, 0.0, 60.0, None),
        (JUNE, "gold", 0.0, 0.0, 60.0, 30.0, 90.0, 0.5),
    ]
    check(sales.channel_tier_sales, expected, fact_order_items=fact_rows)


def test_rolling_windows_span_7_and_28_days(check):
    fact_rows = lines(
        *(
            {"order_date": date_at_offset(days), "customer_id": days}
            for days in (0, 6, 7, 27, 28)
        )
    )
    expected = [
        ("books", date_at_offset(0), 60.0, 60.0, 60.0, 1),
        ("books", date_at_offset(6), 60.0, 120.0, 120.0, 2),
        ("books", date_at_offset(7), 60.0, 120.0, 180.0, 3),
        ("books", date_at_offset(27), 60.0, 60.0, 240.0, 4),
        ("books", date_at_offset(28), 60.0, 120.0, 240.0, 4),
    ]
    check(sales.rolling_category_sales, expected, fact_order_items=fact_rows)


def test_top_products_break_ties_by_lowest_product_id(check):
    fact_rows = lines(*({"product_id": id_} for id_ in [*range(1, 12), 11]))
    expected = [(JUNE, "books", 1, 11, "Atlas", 4, 120.0)]
    expected += [(JUNE, "books", id_ + 1, id_, None, 2, 60.0) for id_ in range(1, 10)]
    products = [{"product_id": 11, "product_name": "Atlas"}]
    check(
        sales.top_products_by_category,
        expected,
        fact_order_items=fact_rows,
        shop_products=products,
    )


def test_abc_classes_change_at_exactly_80_and_95_percent(check):
    fact_rows = lines(
        *(
            {"product_id": id_, "gross_revenue": amount}
            for id_, amount in enumerate([40, 40, 15, 5, 0, -9])
        )
    )
    expected = [
        (0, 40.0, 1, 0.4, "A"),
        (1, 40.0, 2, 0.8, "A"),
        (2, 15.0, 3, 0.95, "B"),
        (3, 5.0, 4, 1.0, "C"),
    ]
    check(sales.product_abc_classes, expected, fact_order_items=fact_rows)


def test_discount_bands_include_lower_price_bound(check):
    prices = ["101", "100", "90", "89.9999", "80", "79.9999"]
    fact_rows = lines(
        *({"unit_price": Decimal(price)} for price in prices), {"product_id": 2}
    )
    expected = [
        ("books", "above_list", 1, 2, 60.0, 36.0, -2.0),
        ("books", "at_list", 1, 2, 60.0, 36.0, 0.0),
        ("books", "up_to_10", 1, 2, 60.0, 36.0, 20.0),
        ("books", "up_to_20", 2, 4, 120.0, 72.0, 60.0002),
        ("books", "over_20", 1, 2, 60.0, 36.0, 40.0002),
        ("books", "unknown", 1, 2, 60.0, 36.0, None),
    ]
    products = [
        {"product_id": 1, "list_price": 100},
        {"product_id": 2, "list_price": 0},
    ]
    check(
        sales.discount_margin_report,
        expected,
        fact_order_items=fact_rows,
        shop_products=products,
    )


def test_tied_customers_get_equal_value_scores(check):
    fact_rows = lines(
        {},
        {"order_id": 11},
        {"customer_id": 2},
        {"customer_id": 3, "order_date": LAST_MONTH},
    )
    expected = [
        (1, 0, 2, 120.0, 72.0, 2, 4, 4),
        (2, 0, 1, 60.0, 36.0, 2, 1, 1),
        (3, 17, 1, 60.0, 36.0, 1, 1, 1),
    ]
    check(sales.customer_value_scores, expected, fact_order_items=fact_rows)


def test_cohort_retention_uses_calendar_months(check):
    purchases = [
        (1, date(2026, 5, 31)),
        (1, JUNE),
        (1, date_at_offset(29)),
        (2, MAY),
        (2, date(2026, 8, 1)),
    ]
    fact_rows = lines(
        *({"customer_id": id_, "order_date": day} for id_, day in purchases)
    )
    expected = [
        (MAY, 0, 2, 2, 1.0, 120.0),
        (MAY, 1, 2, 1, 0.5, 120.0),
        (MAY, 3, 2, 1, 0.5, 60.0),
    ]
    check(sales.cohort_retention, expected, fact_order_items=fact_rows)


def test_customer_tier_history(check):
    tiers = [
        (0, "silver"),
        (0, "gold"),
        (1, None),
        (5, "gold"),
        (6, "Gold"),
        (6, None),
        (9, "gold"),
    ]
    fact_rows = lines(
        *(
            {"order_date": date_at_offset(days), "customer_tier": tier}
            for days, tier in tiers
        )
    )
    expected = [
        (1, date_at_offset(0), date_at_offset(6), "gold", 2),
        (1, date_at_offset(6), date_at_offset(9), "Gold", 1),
        (1, date_at_offset(9), None, "gold", 1),
    ]
    check(sales.customer_tier_history, expected, fact_order_items=fact_rows)


def test_date_is_rerun_unless_latest_run_succeeded(check):
    start_date = date(2025, 6, 1)
    log_rows = [
        make_run_log_row(
            f"a{n}",
            "SUCCESS",
            execution_date=start_date + timedelta(n),
            finished_at=NOON,
        )
        for n in range(364)
    ]
    log_rows += [
        make_run_log_row("b", "FAILED"),
        make_run_log_row(
            "c", "FAILED", execution_date=start_date, started_at=NOON - timedelta(1)
        ),
    ]
    expected = [
        (MAY, "FAILED", "b", 2, NOON),
        (date(2026, 5, 31), "MISSING", None, 0, None),
    ]
    check(
        runs.plan_reruns,
        expected,
        etl_run_log=[*log_rows, make_run_log_row("d", "FAILED", execution_date=JUNE)],
    )


def test_run_health_report(check):
    log_rows = [
        make_run_log_row("a", "SUCCESS", finished_at=NOON, rows_loaded=7),
        make_run_log_row("b", "FAILED", finished_at=NOON + timedelta(seconds=2.5)),
        make_run_log_row(
            "c", "success", finished_at=NOON - timedelta(seconds=1), rows_loaded=1
        ),
        make_run_log_row("d", "RUNNING", dag_id="Daily"),
    ]
    expected = [
        ("daily", MAY, 3, 1, 1, 0, 8, 1.25, 2.5),
        ("Daily", MAY, 1, 0, 0, 1, 0, None, None),
    ]
    check(runs.run_health_report, expected, etl_run_log=log_rows)


def test_run_lineage_audit(check):
    log_rows = [
        make_run_log_row("first", "SUCCESS", rows_loaded=9),
        make_run_log_row("open", "RUNNING"),
        make_run_log_row("idle", "FAILED"),
    ]
    fact_rows = lines(
        {}, {"order_date": LAST_MONTH}, {"etl_run_id": "open"}, {"etl_run_id": "First"}
    )
    expected = [
        ("first", "SUCCESS", 9, 2, 120.0, LAST_MONTH, DAY, False),
        ("open", "RUNNING", None, 1, 60.0, DAY, DAY, True),
        ("idle", "FAILED", None, 0, 0.0, None, None, False),
        ("First", None, None, 1, 60.0, DAY, DAY, True),
    ]
    check(
        runs.run_lineage_audit,
        expected,
        etl_run_log=log_rows,
        fact_order_items=fact_rows,
    )


def test_feed_file_stats(check):
    feed_rows = [
        make_raw_row(channel=None),
        make_raw_row(channel=None),
        make_raw_row(order_id="10.0", order_item_id="2"),
    ]
    expected = [
        (f"inbox/dt={DAY}/orders.csv", DAY, 3, 1, 2, 1),
        ("stray.csv", None, 1, 0, 1, 0),
    ]
    check(
        feed.feed_file_stats,
        expected,
        order_feed=[*feed_rows, make_raw_row(source_path="stray.csv", order_id="n/a")],
    )


def test_conflicting_deliveries(check):
    feed_rows = [
        *(
            make_raw_row(**overrides)
            for overrides in [{}, {"quantity": "2.0"}, {"channel": "Web"}]
        ),
        *(
            make_raw_row(order_item_id="2", **overrides)
            for overrides in [{}, {"order_id": "11", "channel": None}]
        ),
        *(
            make_raw_row(order_item_id="3", **overrides)
            for overrides in [{}, {"quantity": "0"}]
        ),
        delivered(NEXT_DAY, order_item_id="3", quantity="5"),
    ]
    expected = [
        (DAY, 1, 3, 2, 10, True, "channel"),
        (DAY, 2, 2, 2, 11, False, "order_id,channel"),
    ]
    check(feed.conflicting_deliveries, expected, order_feed=feed_rows)


def test_late_arrival_report(check):
    future_dated_row = delivered(
        NEXT_DAY,
        order_item_id="4",
        order_date=str(date_at_offset(3)),
        quantity="1",
        unit_price="0.005",
    )
    feed_rows = [
        delivered(DAY),
        *(delivered(NEXT_DAY, order_item_id=id_) for id_ in "1233"),
        future_dated_row,
    ]
    expected = [
        (DAY, DAY, 0, 1, 0, 60.0, 1.0),
        (NEXT_DAY, DAY, 1, 3, 1, 180.0, 0.75),
        (NEXT_DAY, date_at_offset(3), -2, 1, 0, 0.01, 0.25),
    ]
    check(feed.late_arrival_report, expected, order_feed=feed_rows)


def test_line_history_adds_version_only_on_change(check):
    feed_rows = [
        delivered(date_at_offset(days), channel=channel)
        for days, channel in enumerate(["web", "web", None, "web"])
    ]
    common_values = (1, 10, DAY, 1, 1, 2, 30.0)
    expected = [
        (*common_values, "web", 1, date_at_offset(0), date_at_offset(2)),
        (*common_values, None, 2, date_at_offset(2), date_at_offset(3)),
        (*common_values, "web", 3, date_at_offset(3), None),
    ]
    check(feed.line_version_history, expected, order_feed=feed_rows)


def test_orphan_key_report(check):
    feed_rows = [
        delivered(DAY, customer_id="7"),
        delivered(NEXT_DAY, customer_id="8", product_id="8"),
        delivered(DAY, order_item_id="2", customer_id="8", order_date=str(LAST_MONTH)),
        delivered(DAY, order_item_id="3"),
    ]
    expected = [
        ("customer", 8, 2, 120.0, LAST_MONTH, DAY),
        ("product", 8, 1, 60.0, DAY, DAY),
    ]
    dimension_tables = {
        "shop_customers": [{"customer_id": 1}],
        "shop_products": [{"product_id": 1}],
    }
    check(feed.orphan_key_report, expected, order_feed=feed_rows, **dimension_tables)
