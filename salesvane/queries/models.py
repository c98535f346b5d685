"""Queries that fit each model, save it to a new shared directory and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesvane.models.category_propensity import fit_category_propensity
from salesvane.models.clusters import fit_customer_clusters
from salesvane.models.customer_value import fit_customer_value
from salesvane.models.lapse_risk import fit_lapse_risk
from salesvane.models.recommendations import fit_recommendations
from salesvane.models.spend_response import optimize_spend
from salesvane.models.territory_forecast import fit_territory_forecast
from salesvane.queries.period import AS_OF, HOLDOUT_START
from salesvane.sources.staging import make_temp_path
from salesvane.sources.tables import SalesTables


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into six segments, as an alternative to rule-based segmentation."""
    tables = SalesTables.from_folder(spark, folder)
    output_path = make_temp_path(spark, "clusters")
    return fit_customer_clusters(tables, AS_OF, output_path).predictions()


def lapse_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's churn probability (no orders for a year) and the actual outcome."""
    tables = SalesTables.from_folder(spark, folder)
    output_path = make_temp_path(spark, "lapse-risk")
    return fit_lapse_risk(tables, HOLDOUT_START, output_path).predictions()


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted and actual revenue over a one-year horizon."""
    tables = SalesTables.from_folder(spark, folder)
    output_path = make_temp_path(spark, "customer-value")
    return fit_customer_value(tables, HOLDOUT_START, output_path).predictions()


def category_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cross-sell gap's one-year conversion probability and the actual outcome."""
    tables = SalesTables.from_folder(spark, folder)
    output_path = make_temp_path(spark, "propensity")
    return fit_category_propensity(tables, HOLDOUT_START, output_path).predictions()


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's top ten ranked recommendations, excluding past purchases."""
    tables = SalesTables.from_folder(spark, folder)
    output_path = make_temp_path(spark, "recommendations")
    return fit_recommendations(tables, HOLDOUT_START, output_path).predictions()


def territory_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return this year's monthly revenue per territory, as forecast last December and actual."""
    tables = SalesTables.from_folder(spark, folder)
    output_path = make_temp_path(spark, "forecast")
    return fit_territory_forecast(
        tables, date(AS_OF.year, 1, 1), output_path, AS_OF.month
    ).predictions()


def budget_response_optimization(spark: SparkSession, folder: str) -> DataFrame:
    """Return the budget allocation that maximizes expected profit under diminishing returns."""
    return optimize_spend(SalesTables.from_folder(spark, folder), AS_OF)
