import math
import re

import pytest
from pyspark.sql.functions import lit

from salesmart.operators.checks import BatchRejected, require_valid, unstorable_dates
from salesmart.schemas import FLOAT_BATCH_LINE_SCHEMA
from tests.helpers import DAY, LAST_MONTH, make_fact_row, make_df


def make_batch(spark, *row_overrides):
    return make_df(
        spark,
        FLOAT_BATCH_LINE_SCHEMA,
        [make_fact_row(**overrides) for overrides in row_overrides],
    )


@pytest.mark.parametrize(
    "line",
    [
        {"gross_revenue": 0},
        {"margin_pct": 100},
        {"margin_pct": -100},
        {"margin_pct": None},
        {"margin_pct": 999, "gross_revenue": -1, "order_date": LAST_MONTH},
        {"margin_pct": 999, "order_date": LAST_MONTH, "dt": LAST_MONTH},
    ],
)
def test_validation_accepts_boundary_values_nulls_and_other_dates(spark, line):
    require_valid(make_batch(spark, {}, line), DAY)


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        ([], "COUNT(*) = 0"),
        ([{"order_date": LAST_MONTH}], "not_empty failed for 2026-06-01: COUNT(*) = 0"),
        (
            [{"gross_revenue": -1}, {"gross_revenue": -0.001}, {"margin_pct": 101}],
            "negative gross_revenue on 2 line",
        ),
        (
            [{"margin_pct": 101}, {"margin_pct": -101}, {"margin_pct": math.nan}],
            "margin_pct outside +/-100 on 3 line",
        ),
    ],
)
def test_validation_reports_first_failed_check(spark, lines, message):
    with pytest.raises(BatchRejected, match=re.escape(message)):
        require_valid(make_batch(spark, *lines), DAY)


@pytest.mark.parametrize(
    ("line", "fits"),
    [
        (
            {
                "unit_price": 99999999999999.98,
                "gross_revenue": 9999999999999998.0,
                "unit_cost": None,
            },
            True,
        ),
        ({"unit_price": 1e14}, False),
        ({"gross_margin": -1e16}, False),
        ({"unit_cost": math.nan}, False),
        ({"margin_pct": math.inf}, False),
    ],
)
def test_amounts_must_fit_warehouse_types(spark, line, fits):
    assert unstorable_dates(make_batch(spark, {}, line)) == ([] if fits else [DAY])


@pytest.mark.parametrize(("text", "fits"), [("1001", True), ("x1001", False)])
def test_staged_string_ids_must_be_numeric(spark, text, fits):
    batch_df = make_batch(spark, {}).withColumn("order_item_id", lit(text))
    assert unstorable_dates(batch_df) == ([] if fits else [DAY])
