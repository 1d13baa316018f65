"""Entry points that run the models on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow.models.closure import predict_closure_risk
from specimenflow.models.intake import forecast_intake
from specimenflow.models.quantity import estimate_quantities
from specimenflow.models.specimen_type import suggest_types
from specimenflow.sources.inventory import Inventory


def quantity_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Return an estimated quantity for every specimen."""
    return estimate_quantities(Inventory.open(spark, source)["specimens"])


def specimen_type_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Return a suggested type for every specimen."""
    return suggest_types(Inventory.open(spark, source))


def specimen_closure_risk(spark: SparkSession, source: str) -> DataFrame:
    """Return the probability that each active or closed specimen is used up."""
    return predict_closure_risk(Inventory.open(spark, source))


def intake_forecast(
    spark: SparkSession, source: str, first_year: int = 2015, forecast_year: int = 2024
) -> DataFrame:
    """Return each centre's year-ahead monthly intake forecast with the actual counts."""
    return forecast_intake(
        Inventory.open(spark, source)["specimens"], first_year, forecast_year
    )
