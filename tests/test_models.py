"""Test that models are accurate on holdout orders, have no data leakage and can be reloaded."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from salesvane.models.category_propensity import (
    fit_category_propensity,
    score_category_propensity,
)
from salesvane.models.clusters import fit_customer_clusters, score_customer_clusters
from salesvane.models.customer_value import fit_customer_value, score_customer_value
from salesvane.models.lapse_risk import fit_lapse_risk, score_lapse_risk
from salesvane.models.recommendations import HALF_LIFE_DAYS, fit_recommendations
from salesvane.models.spend_response import optimize_spend
from salesvane.models.territory_forecast import fit_territory_forecast
from salesvane.queries.period import AS_OF, HOLDOUT_START
from salesvane.queries.shared_sql import SOLD_LINES_CTE
from salesvane.sources.tables import SalesTables
from tests.small_tables import make_df
from tests.support import assert_same_rows, rows, get_sample_dir, fetch_sql_rows

TRAIN_FILTER = f"order_date < '{HOLDOUT_START}'"
HOLDOUT_FILTER = f"order_date::DATE BETWEEN '{HOLDOUT_START}' AND '{AS_OF}'"
GROUP_BY_CUSTOMER_SQL = (
    "FROM sales_orders JOIN customers USING (customer_id) GROUP BY customer_id"
)
NEW_YEAR = date(2025, 1, 1)


@pytest.fixture(scope="module")
def folder():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return SalesTables.from_folder(spark, folder)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_lapse_risk(tables, folder, tmp_path):
    run = fit_lapse_risk(tables, HOLDOUT_START, str(tmp_path))
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER ({TRAIN_FILTER}), count(*) FILTER ({HOLDOUT_FILTER}) = 0
        {GROUP_BY_CUSTOMER_SQL} HAVING bool_or({TRAIN_FILTER})"""
    assert_same_rows(
        [row[:3] for row in rows(run.predictions())],
        fetch_sql_rows(folder, expected_sql),
    )

    predictions = run.predictions().toPandas()
    auc = area_under_roc(predictions.lapsed, predictions.lapse_probability)
    assert auc >= 0.8 and run.quality()["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )
    assert predictions.lapse_probability.mean() == pytest.approx(
        predictions.lapsed.mean(), abs=0.05
    )
    assert_same_rows(
        rows(score_lapse_risk(tables, run, HOLDOUT_START)),
        rows(run.predictions(), "customer_id", "lapse_probability"),
    )


def test_customer_value(tables, folder, tmp_path):
    run = fit_customer_value(tables, HOLDOUT_START, str(tmp_path))
    expected_sql = f"""
        SELECT customer_id, sum(total_due) FILTER ({TRAIN_FILTER}), sum(if({HOLDOUT_FILTER}, total_due, 0))
        {GROUP_BY_CUSTOMER_SQL} HAVING bool_or({TRAIN_FILTER})"""
    assert_same_rows(
        [row[:3] for row in rows(run.predictions())],
        fetch_sql_rows(folder, expected_sql),
    )

    predictions = run.predictions().toPandas().astype(float)
    top_decile = predictions.nlargest(-(-len(predictions) // 10), "predicted_revenue")
    revenue_share = top_decile.actual_revenue.sum() / predictions.actual_revenue.sum()
    assert revenue_share >= 0.6 and run.quality()["top_tenth_share"] == pytest.approx(
        revenue_share
    )
    assert predictions.predicted_revenue.sum() == pytest.approx(
        predictions.actual_revenue.sum(), rel=0.25
    )
    assert_same_rows(
        rows(score_customer_value(tables, run, HOLDOUT_START)),
        rows(run.predictions(), "customer_id", "predicted_revenue"),
    )


def test_category_propensity(tables, folder, tmp_path):
    run = fit_category_propensity(tables, HOLDOUT_START, str(tmp_path))
    expected_sql = f"""
        WITH {SOLD_LINES_CTE},
        offers AS (
            SELECT category_id FROM sold_lines WHERE {TRAIN_FILTER}
            GROUP BY ALL HAVING sum(list_price - standard_cost) > 100 * count(*)),
        holdings AS (
            SELECT customer_id, list(category_id) FILTER ({TRAIN_FILTER}) AS had,
                   list(category_id) FILTER ({HOLDOUT_FILTER}) AS took,
                   unnest((SELECT list(category_id) FROM offers)) AS offer
            FROM sold_lines JOIN customers USING (customer_id) GROUP BY customer_id)
        SELECT customer_id, offer, coalesce(list_contains(took, offer), false)
        FROM holdings WHERE NOT list_contains(had, offer)"""
    assert_same_rows(
        [row[:3] for row in rows(run.predictions())],
        fetch_sql_rows(folder, expected_sql),
    )

    predictions = run.predictions().toPandas()
    assert area_under_roc(predictions.converted, predictions.propensity) >= 0.75
    assert_same_rows(
        rows(score_category_propensity(tables, run, HOLDOUT_START)),
        rows(run.predictions().drop("converted")),
    )


def test_customer_clusters(tables, folder, tmp_path):
    run = fit_customer_clusters(tables, AS_OF, str(tmp_path))
    expected_sql = f"""
        SELECT customer_id, datediff('month', max(order_date), DATE '{AS_OF}'), count(*),
               sum(total_due) {GROUP_BY_CUSTOMER_SQL}"""
    assert_same_rows(
        [row[:4] for row in rows(run.predictions())],
        fetch_sql_rows(folder, expected_sql),
    )

    predictions = run.predictions().toPandas().astype(float)
    log_revenue = np.log1p(predictions.total_revenue.clip(lower=0))
    features = pd.concat(
        [
            predictions.months_since_last_order,
            np.log(predictions.order_count),
            log_revenue,
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(predictions.cluster).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    cluster_idx = predictions.cluster.to_numpy(int) - 1
    unexplained_variance = (
        sq_distances[np.arange(len(cluster_idx)), cluster_idx].sum()
        / (features**2).to_numpy().sum()
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert predictions.groupby("cluster").total_revenue.mean().is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) == cluster_idx).mean() >= 0.98
    assert unexplained_variance <= 0.3
    assert run.quality()["unexplained_variance"] == pytest.approx(
        unexplained_variance, abs=0.01
    )
    assert_same_rows(
        rows(score_customer_clusters(tables, run, AS_OF)), rows(run.predictions())
    )


def get_purchases_by_customer(folder: str, date_filter: str) -> dict[int, set[int]]:
    purchases_sql = f"""
        SELECT customer_id, list(product_id) FROM order_lines JOIN products USING (product_id)
        JOIN sales_orders USING (order_id) JOIN customers USING (customer_id)
        WHERE {date_filter} GROUP BY ALL"""
    return {
        customer: set(products)
        for customer, products in fetch_sql_rows(folder, purchases_sql)
    }


def collect_and_check_offers(
    run, purchases: dict[int, set[int]]
) -> dict[int, list[int]]:
    """Return ranked offers per customer, asserting each gets as many unpurchased products as possible, up to 10."""
    offers = defaultdict(list)
    sold_products = set().union(*purchases.values())
    for customer, rank, product in sorted(rows(run.predictions())):
        offers[customer].append(product)
        assert rank == len(offers[customer])
    assert offers.keys() <= purchases.keys()
    for customer, products in purchases.items():
        candidates = sold_products - products
        assert (
            len(candidates.intersection(offers[customer]))
            == len(offers[customer])
            == min(10, len(candidates))
        )
    return offers


def test_recommendations_beat_popularity_baseline(tables, folder, tmp_path):
    run = fit_recommendations(tables, HOLDOUT_START, str(tmp_path))
    train = get_purchases_by_customer(folder, TRAIN_FILTER)
    holdout = get_purchases_by_customer(folder, f"NOT {TRAIN_FILTER}")
    offers = collect_and_check_offers(run, train)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    for customer in train.keys() & holdout.keys():
        baseline_offers = [
            product for product in popular_products if product not in train[customer]
        ][:10]
        hits["hits"] += len(holdout[customer].intersection(offers[customer]))
        hits["most_bought_hits"] += len(holdout[customer].intersection(baseline_offers))
    assert run.quality() == hits
    assert hits["hits"] > 1.2 * hits["most_bought_hits"]


def compute_scores_brute_force(folder: str) -> pd.DataFrame:
    """Compute the model's full customer-by-product score matrix, with NaN for products already purchased."""
    purchases_sql = f"""
        SELECT customer_id, product_id, coalesce(s.subcategory_id, -1),
               pow(0.5, (DATE '{HOLDOUT_START}' - min(order_date)::DATE) / {HALF_LIFE_DAYS})
        FROM order_lines JOIN products USING (product_id)
        LEFT JOIN subcategories AS s USING (subcategory_id)
        JOIN sales_orders USING (order_id) JOIN customers USING (customer_id)
        WHERE {TRAIN_FILTER} GROUP BY ALL"""
    purchases = pd.DataFrame(
        fetch_sql_rows(folder, purchases_sql), columns=["who", "what", "line", "weight"]
    )
    subcategory_counts = pd.crosstab(purchases.who, purchases.line)
    subcategory_shares = subcategory_counts.div(subcategory_counts.sum(axis=1), axis=0)
    cooccurrence = (
        subcategory_shares.T @ subcategory_counts
        - np.diag(subcategory_shares.sum())
        + 1e-6
    )
    affinities = subcategory_counts @ cooccurrence.div(cooccurrence.sum(axis=1), axis=0)
    demand = purchases.pivot_table("weight", "line", "what", "sum", fill_value=0)
    scores = affinities @ demand.div(demand.sum(axis=1), axis=0)
    return scores.mask(pd.crosstab(purchases.who, purchases.what) > 0)


@pytest.mark.parametrize("depth", [64, 3])
def test_offers_match_brute_force_top_k(spark, awkward_folder, tmp_path, depth):
    tables = SalesTables.from_folder(spark, awkward_folder)
    run = fit_recommendations(tables, HOLDOUT_START, str(tmp_path), depth=depth)
    scores = compute_scores_brute_force(awkward_folder)
    for customer, offers in collect_and_check_offers(
        run, get_purchases_by_customer(awkward_folder, TRAIN_FILTER)
    ).items():
        top_scores = scores.loc[customer].dropna().nlargest(10)
        assert list(scores.loc[customer, offers]) == pytest.approx(
            list(top_scores), rel=1e-5
        )


def test_recommendations_distinguish_300_subcategories(spark, shop, tmp_path):
    # Buyers of subcategory 1 also buy from 2, and twice as many buyers of subcategory 256 also buy from 300.
    baskets = {1: [1, 2], 2: [256, 300], 3: [256, 300], 4: [1], 5: [256]}
    tables = shop.replacing(
        subcategories=make_df(spark, "subcategories", [(n, 1) for n in range(1, 301)]),
        products=make_df(spark, "products", [(n, "P", n, 1, 1) for n in range(1, 301)]),
        sales_orders=make_df(
            spark, "sales_orders", [(n, n, 1, "2024-01-01", 1) for n in baskets]
        ),
        order_lines=make_df(
            spark, "order_lines", [(n, p, 1) for n in baskets for p in baskets[n]]
        ),
    )
    offers_df = fit_recommendations(tables, HOLDOUT_START, str(tmp_path)).predictions()
    top_offers_df = offers_df.where("offer_rank = 1 AND customer_id > 3")
    assert sorted(rows(top_offers_df)) == [(4, 1, 2), (5, 1, 300)]


def test_oldest_orders_affect_forecast(tables, tmp_path):
    is_2020 = F.year("order_date") == 2020
    scaled_total = when(is_2020, col("total_due") * 9).otherwise(col("total_due"))
    orders_df = tables.sales_orders.withColumn(
        "total_due", scaled_total.cast("decimal(19,4)")
    )

    def compute_forecasts(source_tables: SalesTables) -> np.ndarray:
        predictions_df = fit_territory_forecast(
            source_tables, NEW_YEAR, str(tmp_path)
        ).predictions()
        return np.array([row[-1] for row in sorted(rows(predictions_df))])

    before = compute_forecasts(tables)
    after = compute_forecasts(tables.replacing(sales_orders=orders_df))
    assert np.mean(after > before * 1.001) > 0.5


def test_territory_forecast_beats_seasonal_naive_baseline(tables, folder, tmp_path):
    run = fit_territory_forecast(tables, NEW_YEAR, str(tmp_path), months=9)
    expected_sql = """
        SELECT territory_id, make_date(2025, m, 1),
               sum(if(date_trunc('month', order_date) = make_date(2025, m, 1), total_due, 0)),
               sum(if(date_trunc('month', order_date) = make_date(2024, m, 1), total_due, 0))
        FROM (SELECT *, unnest(range(1, 10)) AS m FROM sales_orders)
        JOIN territories USING (territory_id)
        GROUP BY territory_id, m HAVING min(year(order_date)) < 2025"""
    assert_same_rows(
        [row[:4] for row in rows(run.predictions())],
        fetch_sql_rows(folder, expected_sql),
    )

    actual, prior_year, forecast = np.array(
        [r[2:] for r in rows(run.predictions())], float
    ).T
    abs_error = np.abs(forecast - actual).sum()
    assert forecast.min() >= 0 and abs_error < 0.85 * np.abs(prior_year - actual).sum()
    assert run.quality()["absolute_error"] == pytest.approx(abs_error)


@pytest.mark.parametrize(
    ("fit", "outcome"),
    [
        (fit_lapse_risk, "lapsed"),
        (fit_customer_value, "actual_revenue"),
        (fit_category_propensity, "converted"),
        (fit_territory_forecast, "actual_revenue"),
        (fit_recommendations, ""),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, awkward_folder, tmp_path, fit, outcome
):
    full_tables = SalesTables.from_folder(spark, awkward_folder)
    train_tables = full_tables.replacing(
        sales_orders=full_tables.sales_orders.where(TRAIN_FILTER)
    )
    with_holdout, without_holdout = (
        rows(fit(tables, HOLDOUT_START, str(tmp_path)).predictions().drop(outcome))
        for tables in (full_tables, train_tables)
    )
    assert with_holdout and all(0 <= row[-1] < float("inf") for row in with_holdout)
    assert_same_rows(with_holdout, without_holdout)


def test_spend_response_recovers_known_elasticity_and_optimal_allocation(spark, shop):
    # Sales are 10 * cost^0.6 * customers^0.3 in both years.
    territory_specs = [
        (1, 1000, 800, 2),
        (2, 4000, 4400, 3),
        (3, 250, 300, 6),
        (4, 9000, 7000, 1),
    ]
    territories = [
        (
            n,
            "T",
            "XA",
            *(f"{10 * c**0.6 * num_customers**0.3:.4f}" for c in costs),
            *costs,
        )
        for n, *costs, num_customers in territory_specs
    ]
    orders = [
        (n * 100_000 + customer * 10_000 + year, customer, n, f"{year}-02-01", 1)
        for n, _, _, num_customers in territory_specs
        for customer in range(1, num_customers + 1)
        for year in (2024, 2025)
    ]
    tables = shop.replacing(
        territories=make_df(
            spark, "territories", [*territories, (5, "Free", "XA", 9, 9, 0, 0)]
        ),
        sales_orders=make_df(spark, "sales_orders", orders),
    )
    plan = (
        optimize_spend(tables, AS_OF, 9000, max_increase=20)
        .toPandas()
        .set_index("territory_id")
    )

    assert list(plan.elasticity.dropna()) == pytest.approx([0.6] * 4, abs=1e-4)
    assert plan.allocation.sum() == pytest.approx(9000)
    assert (
        plan.allocation[3] == pytest.approx(250 * 20)
        and plan.allocation[[4, 5]].sum() == 0
    )
    returns = plan.marginal_return
    assert (
        returns[3] > returns[1] == pytest.approx(returns[2]) and returns[2] > returns[4]
    )


@pytest.mark.parametrize("budget", [1e7, 1e9])
def test_reallocating_between_territories_does_not_increase_expected_profit(
    tables, budget
):
    plan_df = optimize_spend(tables, AS_OF, budget).join(
        tables.territories, "territory_id"
    )
    metrics_df = plan_df.select(
        "sales_ytd", "cost_ytd", "elasticity", "allocation"
    ).dropna()
    sales, cost, elasticity, allocation = np.array(rows(metrics_df), float).T
    assert allocation.sum() == pytest.approx(budget)
    for source_idx in np.flatnonzero(allocation):
        for fraction in (0.01, 1):
            reallocations = allocation + fraction * allocation[source_idx] * np.eye(
                len(allocation)
            )
            reallocations[:, source_idx] -= fraction * allocation[source_idx]
            projected_sales = (sales * (1 + reallocations / cost) ** elasticity).sum(
                axis=1
            )
            assert projected_sales.max() <= projected_sales[source_idx] * (1 + 1e-12)
