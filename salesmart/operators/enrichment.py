"""Build fact lines by enriching clean order lines with customer and product attributes, revenue and margin."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from salesmart.functions.dates import scheduled_run_id
from salesmart.functions.money import line_margin, line_revenue, margin_percent
from salesmart.operators.cleaning import clean_lines
from salesmart.operators.joins import lookup_join_each, with_accurate_size
from salesmart.schemas import FACT_COLUMNS, UNIT_AMOUNT_TYPE
from salesmart.session import materialize


@dataclass(frozen=True)
class Dimensions:
    """Customer and product attributes to denormalize onto each line, using fact table column names."""

    customers: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, customers: DataFrame, products: DataFrame) -> "Dimensions":
        """Build the dimensions from the shop's source tables, reading only three columns from each."""
        return cls(
            customers.selectExpr(
                "bigint(customer_id) AS customer_id",
                "customer_tier",
                "country AS customer_country",
            ),
            products.selectExpr(
                "bigint(product_id) AS product_id",
                "category AS product_category",
                f"cast(unit_cost AS {UNIT_AMOUNT_TYPE.simpleString()}) AS unit_cost",
            ),
        )

    def frozen(self) -> "Dimensions":
        """Snapshot the dimensions to shared storage, so a live database is read once and retries see the same rows."""
        return Dimensions(materialize(self.customers), materialize(self.products))

    def require_unique_keys(self) -> None:
        """Raise on a duplicate dimension key, which would fan out the join and double-count sales."""
        ids = self.customers.selectExpr(
            "'customer_id' AS key", "customer_id AS id"
        ).unionByName(
            self.products.selectExpr("'product_id' AS key", "product_id AS id")
        )
        duplicate = (
            ids.dropna().groupBy("key", "id").count().filter("count > 1").first()
        )
        if duplicate:
            raise ValueError(
                f"{duplicate.key} {duplicate.id} is in its dimension {duplicate['count']} times"
            )


def price_list(products: DataFrame) -> DataFrame:
    """Return the id and list price of each product with a positive list price."""
    return products.filter("list_price > 0").select("product_id", "list_price")


def with_dimension_attributes(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left-join tier, country, category and cost. Lines with an unmatched customer or product get nulls.

    Spark overestimates the size of these narrow projections, so they are measured to avoid a needless shuffle.
    """
    return lookup_join_each(
        lines,
        customer_id=with_accurate_size(dimensions.customers),
        product_id=with_accurate_size(dimensions.products),
    )


def with_measures(lines: DataFrame) -> DataFrame:
    """Compute revenue, margin and margin percentage. The percentage uses the two rounded amounts."""
    with_amounts = lines.withColumns(
        {"gross_revenue": line_revenue(), "gross_margin": line_margin()}
    )
    return with_amounts.withColumn(
        "margin_pct", margin_percent(col("gross_margin"), col("gross_revenue"))
    )


def with_run_id(df: DataFrame, run_id: Column | None = None) -> DataFrame:
    """Set `etl_run_id` to the run that writes the rows, defaulting to the scheduled run of each row's batch."""
    return df.withColumn("etl_run_id", scheduled_run_id() if run_id is None else run_id)


def enrich(
    lines: DataFrame,
    dimensions: Dimensions,
    run_id: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Enrich clean lines and return the fact columns, followed by the batch date `dt` and the `keep` columns."""
    enriched = with_measures(with_dimension_attributes(lines, dimensions))
    return with_run_id(enriched, run_id).selectExpr(*FACT_COLUMNS, "dt", *keep)


def fact_lines(
    raw: DataFrame, dimensions: Dimensions, run_id: Column | None = None
) -> DataFrame:
    """Clean and enrich any number of batches at once. Needs only one shuffle if the dimensions can be broadcast."""
    return enrich(clean_lines(raw), dimensions, run_id)


def repaired_lines(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Backfill null attributes from the current dimensions and return only the changed fact lines.

    Non-null attributes are preserved as of the time of sale. Margins are computed where the cost is backfilled.
    """
    attributes = ("customer_tier", "customer_country", "product_category", "unit_cost")
    incomplete = fact.filter(" OR ".join(f"{name} IS NULL" for name in attributes))
    backfilled = (
        with_dimension_attributes(
            incomplete.withColumnsRenamed(
                {name: f"stored_{name}" for name in attributes}
            ),
            dimensions,
        )
        .filter(
            " OR ".join(
                f"stored_{name} IS NULL AND {name} IS NOT NULL" for name in attributes
            )
        )
        .withColumns({name: coalesce(f"stored_{name}", name) for name in attributes})
    )
    is_cost_backfilled = expr("stored_unit_cost IS NULL AND unit_cost IS NOT NULL")
    margins = {
        "gross_margin": line_margin(),
        "margin_pct": margin_percent(line_margin(), col("gross_revenue")),
    }
    return backfilled.withColumns(
        {
            name: when(is_cost_backfilled, value).otherwise(col(name))
            for name, value in margins.items()
        }
    ).selectExpr(*fact.columns)
