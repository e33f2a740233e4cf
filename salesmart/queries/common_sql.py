"""Shared DuckDB SQL fragments for parsing the feed, computing exact ratios and loading batches.

The logic is deliberately implemented differently from the Spark code, so the two are unlikely to share a bug.
"""

LINE_VALUES = (
    "order_id, order_date, customer_id, product_id, quantity, unit_price, channel"
)
FACT_VALUES = """order_id, order_date, customer_id, customer_tier, customer_country, product_id,
    product_category, quantity, unit_price, unit_cost, gross_revenue, gross_margin, margin_pct, channel"""
FACT_COLUMNS = f"order_item_id, {FACT_VALUES}, etl_run_id"
FACT_AMOUNTS = "unit_price unit_cost gross_revenue gross_margin margin_pct"
SUMMARY_COLUMNS = """summary_date, product_category, customer_country, order_count,
    units_sold::BIGINT AS units_sold, gross_revenue, gross_margin, avg_order_value"""
SUMMARY_AMOUNTS = "gross_revenue gross_margin avg_order_value"
MONTH = "date_trunc('month', order_date)::DATE"
REVENUE = "round(quantity * unit_price::DECIMAL(28,4), 2)"

_NUMBER_PATTERN = r"' *([+-]?)([0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE]([+-]?[0-9]+))? *'"


def names(columns: str) -> list[str]:
    return [name.strip() for name in columns.split(",")]


def cast_to_double(select_sql: str, amount_columns: str) -> str:
    """Wrap a SELECT statement to cast the given columns to DOUBLE."""
    casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in amount_columns.split())
    return f"SELECT * REPLACE ({casts}) FROM ({select_sql})"


def margin_sql(cost_column: str = "unit_cost") -> str:
    return f"round(quantity * (unit_price::DECIMAL(27,4) - {cost_column}), 2)"


def ratio(dividend: str, divisor: str) -> str:
    """Build SQL for a quotient rounded to two decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    num = f"(({dividend})::DECIMAL(34,2) * 100)::HUGEINT"
    denom = f"nullif((({divisor})::DECIMAL(34,2) * 100)::HUGEINT, 0)"
    return f"((sign({num}) * sign({denom}) * ((200 * abs({num}) + abs({denom})) // (2 * abs({denom}))))::DECIMAL(34,0) * 0.01)"


def normalize_text_sql(expr: str) -> str:
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"nullif(translate(trim({expr}, ' '), '{uppercase}', '{uppercase.lower()}'), '')"


def _scaled_number_sql(expr: str, scale: int) -> str:
    """Build SQL that multiplies a numeric string by 10^scale and truncates toward zero.

    Scaling is done by shifting the decimal point within the string.
    """
    sign, mantissa, exponent = (
        f"regexp_extract({expr}, {_NUMBER_PATTERN}, {group})" for group in (1, 2, 3)
    )
    decimal_pos = f"length(split_part({mantissa}, '.', 1)) + coalesce(TRY_CAST({exponent} AS DOUBLE), 0) + {scale}"
    width = f"greatest(0, least({decimal_pos}, length({expr}) + 40))::INTEGER"
    digits = f"{sign} || '0' || rpad(replace({mantissa}, '.', ''), {width}, '0')"
    return f"(CASE WHEN regexp_full_match({expr}, {_NUMBER_PATTERN}) THEN TRY_CAST({digits} AS HUGEINT) END)"


def _day(expr: str) -> str:
    well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {well_formed} THEN TRY_CAST({expr} AS DATE) END"


def daily_summary_sql(relation: str, extra_keys: str = "") -> str:
    """Build the daily summary query for a relation.

    `extra_keys` lists additional grouping columns, each followed by a comma.
    """
    return f"""
    SELECT {extra_keys} order_date AS summary_date, product_category, customer_country,
           count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
           sum(l.gross_revenue) AS gross_revenue, sum(gross_margin) AS gross_margin,
           {ratio("sum(l.gross_revenue)", "count(*)")} AS avg_order_value
    FROM {relation} l GROUP BY {extra_keys} order_date, product_category, customer_country"""


def upserted_fact_sql(relation: str) -> str:
    """Build a query for the fact table after upserting the batches in `relation`, oldest first."""
    return f"""
    SELECT {", ".join(f"b.{name}" for name in names(FACT_COLUMNS))},
           coalesce(f.loaded_at, (min(b.dt) OVER line + 1)::TIMESTAMP) AS loaded_at
    FROM {relation} b LEFT JOIN fact_order_items f ON f.order_item_id = b.order_item_id
    WINDOW line AS (PARTITION BY b.order_item_id) QUALIFY b.dt = max(b.dt) OVER line
    UNION ALL
    SELECT * FROM fact_order_items WHERE order_item_id NOT IN (SELECT order_item_id FROM {relation})"""


_BATCH_DATE_EXPR = "regexp_extract(source_path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1)"
_DEDUP_ORDER_BY = ", ".join(f"{name} DESC NULLS LAST" for name in names(LINE_VALUES))

# CTEs that parse, validate, deduplicate and enrich the raw feed into fact lines.
FEED_CTES = f"""
typed AS (
    SELECT TRY_CAST({_scaled_number_sql("f.order_item_id", 0)} AS BIGINT) AS order_item_id,
           TRY_CAST({_scaled_number_sql("f.order_id", 0)} AS BIGINT) AS order_id,
           {_day("f.order_date")} AS order_date,
           TRY_CAST({_scaled_number_sql("f.customer_id", 0)} AS BIGINT) AS customer_id,
           TRY_CAST({_scaled_number_sql("f.product_id", 0)} AS BIGINT) AS product_id,
           TRY_CAST({_scaled_number_sql("f.quantity", 0)} AS INTEGER) AS quantity,
           TRY_CAST(round(TRY_CAST({_scaled_number_sql("f.unit_price", 5)} AS DECIMAL(30,0)) * 0.00001, 4)
                    AS DECIMAL(18,4)) AS unit_price,
           nullif(f.channel, '') AS channel, {_day(_BATCH_DATE_EXPR)} AS dt, source_path, f AS delivered
    FROM order_feed f),
judged AS (
    SELECT *, order_item_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
              AND customer_id IS NOT NULL AND product_id IS NOT NULL AS complete,
           coalesce(quantity > 0 AND unit_price > 0, false) AS positive,
           dt IS NOT NULL AND complete AND positive AS is_valid
    FROM typed),
batches AS (SELECT DISTINCT dt FROM typed WHERE dt IS NOT NULL),
deliveries AS (SELECT order_item_id, {LINE_VALUES}, dt FROM judged WHERE is_valid),
clean AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY dt, order_item_id ORDER BY {_DEDUP_ORDER_BY}) = 1),
fact_lines AS (
    SELECT order_item_id, order_id, order_date, customer_id, customer_tier, country AS customer_country,
           product_id, category AS product_category, quantity, unit_price, unit_cost,
           {REVENUE} AS gross_revenue, {margin_sql()} AS gross_margin,
           {ratio("100 * gross_margin", "gross_revenue")} AS margin_pct,
           channel, 'run-' || dt AS etl_run_id, dt
    FROM clean LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products USING (product_id)),
current_lines AS (SELECT * FROM fact_lines QUALIFY dt = max(dt) OVER (PARTITION BY order_item_id))"""

_DECIMAL_SCALES = {
    "unit_price": 4,
    "unit_cost": 4,
    "gross_revenue": 2,
    "gross_margin": 2,
    "margin_pct": 2,
}
_DECIMAL_CASTS = {
    name: f"TRY_CAST(round(TRY_CAST(s.{name}::VARCHAR AS DECIMAL(38,20)), {scale}) AS DECIMAL(18,{scale}))"
    for name, scale in _DECIMAL_SCALES.items()
}

# CTEs that cast staged doubles to decimals and exclude batches in which any cast fails.
STAGED_CTES = f"""
converted AS (
    SELECT * REPLACE ({", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _DECIMAL_CASTS.items())}),
           {" OR ".join(f"s.{name} IS NOT NULL AND {cast_expr} IS NULL" for name, cast_expr in _DECIMAL_CASTS.items())} AS bad
    FROM staged_order_items s),
loadable AS (SELECT * EXCLUDE (bad) FROM converted WHERE dt NOT IN (SELECT dt FROM converted WHERE bad))"""

# Per-batch aggregates: the violation count for each load check, and whether all checks pass.
VIOLATION_COUNT_EXPRS = {
    "not_empty": "(count(*) FILTER (order_date = dt) = 0)::BIGINT",
    "revenue_non_negative": "count(*) FILTER (order_date = dt AND gross_revenue < 0)",
    "margin_range": "count(*) FILTER (order_date = dt AND margin_pct NOT BETWEEN -100 AND 100)",
}
PASSES_CHECKS = f"({' + '.join(VIOLATION_COUNT_EXPRS.values())} = 0)"
FIRST_FAILED_CHECK = f"CASE {' '.join(f'WHEN {count_expr} > 0 THEN {name!r}' for name, count_expr in VIOLATION_COUNT_EXPRS.items())} END"
