from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from salesmart.models.regressions import price_elasticity, revenue_forecast
from salesmart.models.repeat_purchase import repeat_purchase_scores
from salesmart.models.segments import customer_segments
from salesmart.operators.calendar import sales_period
from salesmart.queries import models, sales_sql
from salesmart.schemas import FACT_SCHEMA, PRODUCT_SCHEMA
from salesmart.sources.snapshot import Snapshot
from tests.helpers import (
    LARGE_DATA_CONF,
    DAY,
    assert_same_rows,
    make_fact_row,
    make_df,
    run_sql,
    settings,
    values,
)

CUTOFF = "(SELECT max(order_date) - 30 FROM fact_order_items)"


@pytest.fixture(scope="module")
def larger(data_root) -> str:
    return str(data_root / "sf0.1")


def test_forecast_matches_least_squares_fit(spark, any_snapshot):
    _, sales = run_sql(
        any_snapshot,
        "SELECT product_category, order_date, sum(gross_revenue)::DOUBLE FROM fact_order_items GROUP BY ALL",
    )
    expected = []
    for category in {row[0] for row in sales}:
        start_date, end_date = min(row[1] for row in sales), max(
            row[1] for row in sales
        )
        dates = [
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 15)
        ]
        revenue_by_date = {
            day: amount for name, day, amount in sales if name == category
        }
        actual = np.array([revenue_by_date.get(day, 0) for day in dates[:-14]])
        design_matrix = np.array(
            [[i, *np.eye(7)[day.weekday()]] for i, day in enumerate(dates)]
        )
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:-14], actual)[0]
        rmse = float(np.sqrt(np.mean((actual - fitted[:-14]) ** 2)))
        expected += [
            (category, day, float(value), rmse)
            for day, value in zip(dates[-14:], fitted[-14:])
        ]
    assert_same_rows(
        models.forecast_category_revenue(spark, any_snapshot).collect(), expected, 1e-9
    )


@pytest.mark.parametrize(("span", "rows"), [(1, 0), (13, 0), (14, 14)])
def test_forecast_requires_two_weeks_of_history(spark, span, rows):
    fact_df = make_df(
        spark,
        FACT_SCHEMA,
        [make_fact_row(), make_fact_row(order_date=DAY + timedelta(days=span - 1))],
    )
    assert len(revenue_forecast(fact_df).collect()) == rows


def test_elasticity_statistics_are_null_when_undefined(spark):
    prices = [
        {"product_id": 1, "list_price": Decimal("0.3")},
        {"product_id": 2, "list_price": 9},
    ]
    products_df = make_df(spark, PRODUCT_SCHEMA, prices)
    sales_by_category = {
        "same ratio": [(1, "0.2", 1), (2, "6", 5)],
        "same quantity": [(2, "6", 2), (2, "9", 2)],
        "unit elastic": [(2, "4.5", 6), (2, "13.5", 2), (2, "13.5001", 9)],
    }
    fact_rows = [
        make_fact_row(
            product_category=category,
            product_id=product_id,
            unit_price=Decimal(price),
            quantity=quantity,
        )
        for category in sales_by_category
        for product_id, price, quantity in sales_by_category[category]
    ]
    assert_same_rows(
        price_elasticity(make_df(spark, FACT_SCHEMA, fact_rows), products_df).collect(),
        [
            ("same ratio", 2, None, None, None),
            ("same quantity", 2, 0.0, float(np.log(2)), None),
            ("unit elastic", 2, -1.0, float(np.log(3)), 1.0),
        ],
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = points[
        np.random.default_rng(seed).choice(len(points), 4, replace=False)
    ]
    labels = None
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    while not np.array_equal(labels, distances.argmin(axis=1)):
        labels = distances.argmin(axis=1)
        distances = squared_distances(points, labels)
    return distances.min(axis=1).sum()


def test_segments_have_low_kmeans_cost_and_are_ordered_by_spend(spark, typical):
    segments_df = models.customer_segments(spark, typical)
    _, expected_rfm = run_sql(
        typical,
        f"SELECT customer_id, recency_days, order_count, gross_revenue FROM ({sales_sql.VALUE_SCORES})",
    )
    assert_same_rows(segments_df.drop("segment").collect(), expected_rfm)

    results = np.array(segments_df.collect(), dtype=float)
    log_features = np.log1p(results[:, 1:4].clip(min=0))
    labels = results[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    distances = squared_distances(points, labels)
    assert np.all(
        np.diff([points[labels == segment, 2].mean() for segment in range(4)]) > 0
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 1.25 * min(
        compute_kmeans_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize(
    ("revenues", "segments"),
    [([], []), ([5], [0]), ([0, -3, 0], [0, 0, 0]), ([9, 5, 9], [1, 0, 1])],
)
def test_segmentation_handles_fewer_points_than_clusters(spark, revenues, segments):
    fact_df = make_df(
        spark,
        FACT_SCHEMA,
        [
            make_fact_row(customer_id=id_, gross_revenue=amount)
            for id_, amount in enumerate(revenues)
        ],
    )
    assert values(customer_segments(fact_df), "customer_id", "segment") == list(
        enumerate(segments)
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_every_customer_seen_by_cutoff_has_repeat_purchase_probability(
    spark, any_snapshot
):
    _, expected = run_sql(
        any_snapshot,
        f"""SELECT customer_id, {CUTOFF} - max(order_date) FILTER (order_date <= {CUTOFF}), max(order_date) > {CUTOFF}
            FROM fact_order_items GROUP BY 1 HAVING min(order_date) <= {CUTOFF}""",
    )
    predictions = models.repeat_purchase_scores(spark, any_snapshot).collect()
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.score <= 1 for row in predictions)


@pytest.mark.parametrize("history_days", [400, 60])
def test_repeat_scores_beat_recency_baseline_and_are_calibrated_on_holdout(
    spark, larger, history_days
):
    fact_df = Snapshot(spark, larger).fact
    recent_df = fact_df.where(
        f"datediff(DATE'{sales_period(fact_df)[1]}', order_date) < {history_days}"
    )
    predictions = repeat_purchase_scores(recent_df).toPandas()
    baseline_auc = compute_roc_auc(-predictions.recency_days, predictions.bought_again)
    assert compute_roc_auc(predictions.score, predictions.bought_again) > baseline_auc
    assert abs(predictions.score.mean() - predictions.bought_again.mean()) < 0.1


def test_sales_after_cutoff_do_not_leak_into_scores(spark, typical):
    fact_df = Snapshot(spark, typical).fact
    age_expr = f"datediff(DATE'{sales_period(fact_df)[1]}', order_date)"
    filtered_df = fact_df.where(f"{age_expr} NOT BETWEEN 1 AND 29").repartition(3)
    scores = [
        values(repeat_purchase_scores(df), "customer_id", "score")
        for df in (fact_df, filtered_df)
    ]
    assert scores[0] == scores[1]


def get_purchases(snapshot: str, comparison_op: str) -> dict[int, set[int]]:
    purchases = defaultdict(set)
    query = f"SELECT customer_id, product_id FROM fact_order_items WHERE order_date {comparison_op} {CUTOFF}"
    for customer_id, product_id in run_sql(snapshot, query)[1]:
        purchases[customer_id].add(product_id)
    return purchases


def get_recommendations(spark, snapshot: str) -> dict[int, list]:
    recommendations = defaultdict(list)
    for row in sorted(models.recommend_products(spark, snapshot).collect()):
        recommendations[row.customer_id].append(row)
    return recommendations


def test_recommends_top_unpurchased_products_for_each_customer(spark, any_snapshot):
    history = get_purchases(any_snapshot, "<=")
    recommendations = get_recommendations(spark, any_snapshot)
    catalogue = set().union(*history.values())

    assert set(recommendations) <= set(history)
    for customer_id, purchased in history.items():
        rows, candidates = recommendations[customer_id], catalogue - purchased
        assert [row.position for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_are_the_same_without_broadcasts(spark, awkward):
    expected = get_recommendations(spark, awkward)
    with settings(spark, LARGE_DATA_CONF):
        assert get_recommendations(spark, awkward) == expected


def test_recommendations_beat_popularity_baseline_on_holdout(spark, larger):
    history = get_purchases(larger, "<=")
    holdout = get_purchases(larger, ">")
    recommendations = get_recommendations(spark, larger)
    buyer_counts = Counter(
        product_id for purchased in history.values() for product_id in purchased
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    hits = sum(
        row.product_id in holdout[customer_id]
        for customer_id, rows in recommendations.items()
        for row in rows
    )
    baseline_hits = sum(
        len(
            holdout[customer_id].intersection(
                [
                    p
                    for p in ranked_products[: len(purchased) + 10]
                    if p not in purchased
                ][:10]
            )
        )
        for customer_id, purchased in history.items()
    )
    assert hits > 1.2 * baseline_hits
