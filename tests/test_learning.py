"""Tests for the ML models: data leakage, prediction quality and minimal training data."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starmart.learning.clusters import cluster_customers
from starmart.learning.forecast import forecast_sales
from starmart.learning.freight import estimate_freight
from starmart.learning.losses import score_losses
from starmart.learning.recommendations import PURCHASE_KEY, recommend_products
from starmart.operators.repeats import repeat_rows
from starmart.snapshot import Snapshot
from tests.support import line, lines, to_normalized_rows

CUTOFF_DATE = date(2015, 1, 1)


@pytest.mark.parametrize(
    ("outcome", "predict"),
    [
        ("profit", lambda df: score_losses(df, CUTOFF_DATE).select("loss_probability")),
        (
            "shipping_cost",
            lambda df: estimate_freight(df, CUTOFF_DATE).select("estimated_cost"),
        ),
        (
            "sales",
            lambda df: forecast_sales(df, 2011, CUTOFF_DATE.year).select(
                "forecast_sales"
            ),
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, data_dir, outcome, predict):
    sample_df = Snapshot(spark, data_dir / "sf0.001").lines()
    perturbed_df = sample_df.withColumn(
        outcome,
        F.when(F.col("order_date") >= CUTOFF_DATE, -3).otherwise(1) * F.col(outcome),
    )
    before, after = (
        [value for (value,) in to_normalized_rows(predict(df))]
        for df in (sample_df, perturbed_df)
    )
    assert before and after == pytest.approx(before, rel=1e-6)


def test_recommendations_outperform_bestseller_baseline(spark, data_dir):
    sample_df = Snapshot(spark, data_dir / "sf0.1").lines().dropna(subset=PURCHASE_KEY)
    train_df = sample_df.filter(F.col("order_date") < CUTOFF_DATE)
    holdout_purchases = set(
        map(
            tuple,
            sample_df.filter(F.col("order_date") >= CUTOFF_DATE)
            .select(*PURCHASE_KEY)
            .collect(),
        )
    )
    baskets = defaultdict(set)
    for customer, product in train_df.select(*PURCHASE_KEY).distinct().collect():
        baskets[customer].add(product)
    ranking = [
        product
        for product, _ in Counter(
            p for basket in baskets.values() for p in basket
        ).most_common()
    ]
    bestsellers = {
        (c, p)
        for c, basket in baskets.items()
        for p in islice((p for p in ranking if p not in basket), 10)
    }
    recommended = set(
        map(tuple, recommend_products(train_df).select(*PURCHASE_KEY).collect())
    )
    assert len(recommended & holdout_purchases) > 1.1 * len(
        bestsellers & holdout_purchases
    )


def test_skew_handling_applies_only_to_large_customers_and_preserves_results(spark):
    baskets = {
        "large": range(9),
        "edge": [0, 1, 2],
        "a": [0, 9],
        "b": [1, 10, 11],
        "c": [11],
    }
    sub_categories = ["Desks", "Lamps", None]
    purchases = [
        (customer, product)
        for customer, basket in baskets.items()
        for product in basket
    ]
    lines_df = lines(
        spark,
        *(
            line(customer_id=c, product_id=f"p{i}", sub_category=sub_categories[i % 3])
            for c, i in purchases
        ),
    )
    with patch(
        "starmart.learning.recommendations.repeat_rows", wraps=repeat_rows
    ) as repeat_rows_spy:
        actual = to_normalized_rows(recommend_products(lines_df, 2, max_gathered=3))
    assert {row.customer_id for row in repeat_rows_spy.call_args.args[0].collect()} == {
        "large"
    }
    assert len(actual) == 2 * len(baskets)
    assert actual == to_normalized_rows(recommend_products(lines_df, 2, max_gathered=0))


@pytest.mark.parametrize("bulk_order_years", [[], [2012], [2014]])
def test_forecast_captures_trend_and_seasonality_and_ignores_outliers(
    spark, bulk_order_years
):
    history = [
        line(
            order_date=date(2011 + year_offset, month, 1),
            market=market,
            sales=scale * month * 2.0**year_offset,
        )
        for year_offset in range(5)
        for month in range(1, 13)
        for market, scale in (("small", 1), ("large", 5))
    ]
    bulk_orders = [
        line(order_date=date(year, 9, 1), market="small", sales=1e6)
        for year in bulk_order_years
    ]
    forecast = forecast_sales(
        lines(spark, *history, *bulk_orders), 2011, 2015
    ).collect()
    assert len(forecast) == 24
    assert [row.forecast_sales for row in forecast] == pytest.approx(
        [row.actual_sales for row in forecast]
    )


@pytest.mark.parametrize(
    "training",
    [[], [line()], [line(profit=-1.0)] * 2],
    ids=["nothing", "one gain", "losses"],
)
def test_models_handle_unseen_feature_values_with_minimal_training_data(
    spark, training
):
    unseen_row = line(
        order_date=CUTOFF_DATE,
        discount=None,
        sub_category="new",
        ship_mode="new",
        order_priority=None,
    )
    df = lines(spark, *training, unseen_row)
    assert 0 <= score_losses(df, CUTOFF_DATE).first().loss_probability <= 1
    assert 0 < estimate_freight(df, CUTOFF_DATE).first().estimated_cost < 101


@pytest.mark.parametrize(
    ("sales", "cluster_count"), [([5.0, 5.0, 5.0], 1), ([5.0, 5.0, 900.0], 2)]
)
def test_customers_with_identical_purchases_share_a_cluster(
    spark, sales, cluster_count
):
    df = lines(
        spark,
        *(line(customer_id=str(i), sales=amount) for i, amount in enumerate(sales)),
    )
    clusters = [
        row[-1] for row in to_normalized_rows(cluster_customers(df, CUTOFF_DATE))
    ]
    assert clusters[0] == clusters[1] and len(set(clusters)) == cluster_count


def test_rare_ship_mode_gets_its_own_freight_estimate(spark):
    history = [line(sales=100.0 + i % 2) for i in range(25_000)] + [
        line(ship_mode="Rare", shipping_cost=50.0)
    ] * 100
    unlabeled_rows = [
        line(order_id=mode, ship_mode=mode, shipping_cost=0.0)
        for mode in ("Ground", "Rare")
    ]
    estimates_df = estimate_freight(
        lines(spark, *history, *unlabeled_rows), CUTOFF_DATE
    ).select("order_id", "estimated_cost")
    assert dict(estimates_df.collect()) == {
        "Ground": pytest.approx(5, rel=0.02),
        "Rare": pytest.approx(50, rel=0.2),
    }
