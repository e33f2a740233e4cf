"""Tests for cleaning, enrichment and the daily summary, using inputs that can be verified by hand."""

import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from salesmart.functions.money import rounded_ratio
from salesmart.operators.cleaning import (
    REQUIRED_FIELDS,
    clean_lines,
    current_lines,
    rejected_rows,
)
from salesmart.operators.enrichment import Dimensions, fact_lines
from salesmart.operators.summary import daily_summary
from salesmart.plans.transform import show_quality
from salesmart.schemas import (
    BATCH_LINE_SCHEMA,
    CUSTOMER_SCHEMA,
    FACT_COLUMNS,
    MEASURE_COLUMNS,
    PRODUCT_SCHEMA,
    RAW_FEED_SCHEMA,
    WIDE_AMOUNT_TYPE,
    schema,
)
from salesmart.session import create_literal_df
from tests.helpers import DAY, NEXT_DAY, make_fact_row, make_df, make_raw_row, values


def feed(spark, *rows):
    return make_df(spark, RAW_FEED_SCHEMA, rows)


def test_invalid_rows_are_dropped_and_quarantined_with_reason(spark):
    invalid_cases = [
        (field, None, "missing")
        for field in (*REQUIRED_FIELDS, "quantity", "unit_price")
    ]
    invalid_cases += [
        (field, value, "not_positive")
        for field in ("quantity", "unit_price")
        for value in ("0", "-5")
    ]
    invalid_cases += [
        ("quantity", "0.9", "not_positive"),
        ("quantity", "3000000000", "unreadable"),
    ]
    invalid_cases += [
        ("unit_price", "NaN", "unreadable"),
        ("order_id", " ", "unreadable"),
        ("order_id", "", "missing"),
    ]
    invalid_cases += [("source_path", "inbox/orders.csv", "unreadable")]
    invalid_rows = [make_raw_row(**{field: value}) for field, value, _ in invalid_cases]
    raw_df = feed(spark, *invalid_rows, make_raw_row(order_item_id="2", channel=None))

    assert values(clean_lines(raw_df), "order_item_id", "channel") == [(2, None)]
    assert values(rejected_rows(raw_df), "failed_field", "problem") == sorted(
        (field, reason) for field, _, reason in invalid_cases
    )


def test_deduplication_keeps_valid_row_with_highest_order_id(spark):
    raw_df = feed(
        spark,
        make_raw_row(order_item_id="1001", order_id="5", quantity="7"),
        make_raw_row(order_item_id="1001.0", order_id="9", quantity="3", channel=None),
        make_raw_row(order_item_id="1001", order_id="12", quantity="-1"),
    )
    assert values(
        clean_lines(raw_df), "order_item_id", "order_id", "quantity", "channel"
    ) == [(1001, 9, 3, None)]


def test_deduplication_tie_break_is_independent_of_input_order(spark):
    duplicate_rows = [
        make_raw_row(channel=None),
        make_raw_row(channel="Web"),
        make_raw_row(channel="app"),
    ]
    for ordering in itertools.permutations(duplicate_rows):
        assert values(clean_lines(feed(spark, *ordering)), "channel") == ["app"]


def test_line_is_kept_per_batch_and_only_latest_is_current(spark):
    raw_df = feed(
        spark,
        make_raw_row(order_id="9"),
        make_raw_row(order_id="5", source_path=f"dt={NEXT_DAY}/a.csv"),
    )
    assert values(clean_lines(raw_df), "dt", "order_id") == [(DAY, 9), (NEXT_DAY, 5)]
    assert values(current_lines(raw_df), "dt", "order_id") == [(NEXT_DAY, 5)]


@pytest.mark.parametrize(
    ("quantity", "price", "cost", "expected"),
    [
        ("3", "100", "60", ("300", "120", "40")),
        ("1", "3", "2", ("3", "1", "33.33")),
        ("1", "50", "50", ("50", "0", "0")),
        ("1", "1.005", "2.01", ("1.01", "-1.01", "-100")),
        ("1", "0.004", "1", ("0", "-1", None)),
        ("2", "8", None, ("16", None, None)),
        (
            "2000000000",
            "99999999999999",
            "0",
            ("199999999999998000000000", "199999999999998000000000", "100"),
        ),
    ],
)
def test_computes_revenue_and_margin_measures(spark, quantity, price, cost, expected):
    products_df = make_df(
        spark, PRODUCT_SCHEMA, [{"product_id": 1, "unit_cost": cost and Decimal(cost)}]
    )
    dimensions = Dimensions.of(make_df(spark, CUSTOMER_SCHEMA, []), products_df)
    fact_df = fact_lines(
        feed(spark, make_raw_row(quantity=quantity, unit_price=price)), dimensions
    )
    assert values(fact_df, *MEASURE_COLUMNS) == [
        tuple(amount and Decimal(amount) for amount in expected)
    ]


def test_rounded_ratio_avoids_double_rounding_just_below_half_cent(spark):
    pairs = [
        (Decimal("4999999999.99"), 10**12),
        (Decimal("-5000000000"), 10**12),
        (1, 0),
        (None, 1),
        (2, -3),
    ]
    df = create_literal_df(spark, pairs, schema(n=WIDE_AMOUNT_TYPE, d=WIDE_AMOUNT_TYPE))
    ratios = [row[0] for row in df.select(rounded_ratio(col("n"), col("d"))).collect()]
    assert ratios == [0, Decimal("-0.01"), None, None, Decimal("-0.67")]


def test_rounded_ratio_matches_exact_arithmetic_across_magnitudes(spark):
    rng = random.Random(2)

    def generate_amount(max_digits: int) -> Decimal:
        return Decimal(
            rng.choice([-1, 1]) * rng.randint(1, 10 ** rng.randint(1, max_digits))
        ).scaleb(-2)

    pairs = [(generate_amount(25), generate_amount(20)) for _ in range(500)]
    df = create_literal_df(
        spark, pairs, schema(n=WIDE_AMOUNT_TYPE, d=WIDE_AMOUNT_TYPE)
    ).repartition(1)
    for numerator, denominator, ratio in df.withColumn(
        "ratio", rounded_ratio(col("n"), col("d"))
    ).collect():
        exact_ratio = Fraction(numerator) / Fraction(denominator)
        assert ratio * 100 == int(abs(exact_ratio) * 100 + Fraction(1, 2)) * (
            1 if exact_ratio > 0 else -1
        )


def test_enrichment_adds_dimension_attributes_and_keeps_unmatched_rows(
    spark, dimensions
):
    unmatched_rows = [
        make_raw_row(order_item_id="2", customer_id="999"),
        make_raw_row(order_item_id="3", product_id="999"),
    ]
    fact_df = fact_lines(
        feed(spark, make_raw_row(), *unmatched_rows), dimensions, lit("my-run")
    )

    assert fact_df.dtypes == make_df(spark, BATCH_LINE_SCHEMA, []).dtypes
    assert values(
        fact_df,
        "order_item_id",
        "customer_tier",
        "customer_country",
        "product_category",
        "gross_margin",
    ) == [
        (1, "gold", "NO", "books", 36),
        (2, None, None, "books", 36),
        (3, "gold", "NO", None, None),
    ]
    assert set(values(fact_df, "gross_revenue", "etl_run_id")) == {(60, "my-run")}


def test_rejects_duplicate_dimension_keys(spark, dimensions):
    dimensions.require_unique_keys()
    dimensions_with_duplicates = Dimensions(
        dimensions.customers, dimensions.products.union(dimensions.products)
    )
    with pytest.raises(ValueError, match="product_id 1 "):
        dimensions_with_duplicates.require_unique_keys()


def test_daily_summary_counts_distinct_orders_and_averages_revenue_per_line(spark):
    fact_rows = [
        make_fact_row(gross_revenue=10, quantity=2**31 - 1),
        make_fact_row(gross_revenue=Decimal("30.01"), gross_margin=None),
        make_fact_row(customer_country=None, gross_margin=None),
    ]
    assert values(daily_summary(make_df(spark, BATCH_LINE_SCHEMA, fact_rows))) == [
        (DAY, "books", None, 1, 2, 60, None, 60),
        (DAY, "books", "NO", 1, 2**31 + 1, Decimal("40.01"), 36, Decimal("20.01")),
    ]


def test_quality_report_shows_untruncated_rows_and_empty_batches(spark, capsys):
    long_channel = "c" * 300
    fact_df = make_df(
        spark,
        BATCH_LINE_SCHEMA,
        [
            make_fact_row(channel=long_channel),
            make_fact_row(order_item_id=2, customer_tier=None),
        ],
    )
    assert values(show_quality(fact_df, [DAY, NEXT_DAY])) == [
        (DAY, 2, 1, 0),
        (NEXT_DAY, 0, 0, 0),
    ]
    output = capsys.readouterr().out
    assert f"{len(FACT_COLUMNS)} columns" in output and long_channel in output
