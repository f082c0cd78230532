"""Train and apply each model using a time-based split of a data folder. Models are not persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import SAMPLE_SETTINGS, Ledger, Settings, TableFolder
from ledgerflow.plans.models.classifiers import CLAIM_LIKELIHOOD, DELIVERY_FAILURE
from ledgerflow.plans.models.forecast import forecast_deposits
from ledgerflow.plans.models.payer_suggestion import train_payer_model

# Holdout periods before the run date: a quarter for model evaluation and four weeks for the forecast.
EVALUATION_DAYS = 92
FORECAST_DAYS = 28


def claim_likelihood_model(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Predict the probability that each deposit in the last quarter is claimed."""
    return CLAIM_LIKELIHOOD.train(
        Ledger.trial(spark, data_dir), settings.days_ago(EVALUATION_DAYS)
    )


def delivery_failure_model(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Predict the probability that the first delivery attempt fails for each deposit in the last quarter."""
    return DELIVERY_FAILURE.train(
        Ledger.trial(spark, data_dir), settings.days_ago(EVALUATION_DAYS)
    )


def payer_suggestion_model(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Suggest a payer for each deposit in the last quarter and for earlier unassigned deposits."""
    return train_payer_model(
        Ledger.trial(spark, data_dir), settings.days_ago(EVALUATION_DAYS)
    )


def daily_deposit_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Backtest each organisation's daily deposit forecast over the last four weeks."""
    return forecast_deposits(
        TableFolder(spark, data_dir), settings.days_ago(FORECAST_DAYS), FORECAST_DAYS
    )
