"""Forecast the number of deposits per organisation and day.

The forecast is the organisation's level multiplied by a calendar profile, which captures day-of-week and
turn-of-month seasonality. The profile is pooled across organisations because most have too few deposits to fit
their own. Both components use the full history with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.clock import to_calendar_date, start_of_day
from ledgerflow.functions.money import zero_if_null
from ledgerflow.plans.bank.gates import deposits
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import Tables

LEVEL_HALF_LIFE_DAYS = 42
PROFILE_HALF_LIFE_DAYS = 730
# A daily count that exceeds all others within a week by this factor is most likely a faulty import.
SPIKE_FACTOR = 4
# Level shift detection thresholds: duration in days, rate ratio and log-likelihood ratio.
SHIFT_DAYS = 7
SHIFT_FACTOR = 1.5
SHIFT_EVIDENCE = 10
# L2 regularisation strength, measured in deposits, that shrinks each calendar effect towards zero.
SHRINKAGE = 5.0
TURN_OF_MONTH = (26, 27, 28, 29, 30, 31, 1, 2, 3)


def forecast_deposits(
    tables: Tables, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return the `forecast` and the `actual` count so far for each organisation and day from `start_date`."""
    counts = materialize(
        deposits(tables)
        .filter(
            (F.col("org_id") > 0)
            & (F.col("txn_ts") < start_of_day(start_date + timedelta(horizon_days)))
        )
        .groupBy("org_id", to_calendar_date("txn_ts").alias("day"))
        .count()
    )
    history = _dampen_spikes(
        counts.withColumn("age", F.datediff(F.lit(start_date), "day")).filter("age > 0")
    )
    # Safe to collect: one row per calendar day, regardless of the number of deposits and organisations.
    totals_by_age = dict(history.groupBy("age").agg(F.sum("count")).collect())
    ages = np.arange(1, max(totals_by_age, default=1) + 1)
    daily_totals = np.array([totals_by_age.get(age, 0.0) for age in ages.tolist()])
    day_types = _encode_day_types(start_date, -ages)
    profile = _fit_calendar_profile(
        day_types, daily_totals, 0.5 ** (ages / PROFILE_HALF_LIFE_DAYS)
    )

    weights = 0.5 ** (ages / LEVEL_HALF_LIFE_DAYS)
    cum_exposure = np.cumsum(weights * profile[day_types])
    exposures = pa.table(
        {
            "age": ages,
            "weight": weights,
            "since": cum_exposure,
            "after": np.append(0, cum_exposure[:-1]),
        }
    )
    weighted_history = history.join(
        F.broadcast(
            counts.sparkSession.createDataFrame(exposures.filter(daily_totals > 0))
        ),
        "age",
    )
    future_profile = F.posexplode(
        F.lit(profile[_encode_day_types(start_date, np.arange(horizon_days))].tolist())
    ).alias("ahead", "volume")
    return (
        _estimate_levels(weighted_history)
        .select("*", future_profile)
        .withColumns(
            {
                "day": F.date_add(F.lit(start_date), "ahead"),
                "forecast": F.col("level") * F.col("volume"),
            }
        )
        .join(counts, ["org_id", "day"], "left")
        .select("org_id", "day", "forecast", zero_if_null("count").alias("actual"))
    )


def _dampen_spikes(history: DataFrame) -> DataFrame:
    """Log-scale an isolated spike's excess over the neighbouring days. Sustained growth is unaffected."""
    window = Window.partitionBy("org_id").orderBy("age")
    window_maxima = (
        F.max("count").over(window.rangeBetween(*bounds))
        for bounds in ((-7, -1), (1, 7))
    )
    count = F.col("count")
    neighbor_max = F.col("busiest")
    damped = F.when(
        count > SPIKE_FACTOR * (neighbor_max + 1),
        neighbor_max + F.log(count - neighbor_max),
    ).otherwise(count)
    return history.withColumn(
        "busiest", F.greatest(*window_maxima, F.lit(0))
    ).withColumn("count", damped)


def _estimate_levels(history: DataFrame) -> DataFrame:
    """Estimate each organisation's seasonally adjusted deposit rate since its level shift, or else its first deposit.

    Each day needs its `weight` and the cumulative weighted profile including (`since`) and excluding (`after`) it.
    """
    org_window = Window.partitionBy("org_id")
    weighted_count = F.col("count") * F.col("weight")
    later_window = org_window.orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    window_aggs = {
        "total": F.sum(weighted_count).over(org_window),
        "exposure": F.max("since").over(org_window),
        "later": zero_if_null(F.sum(weighted_count).over(later_window)),
    }
    overall = (F.col("total"), F.col("exposure"))
    post_shift = (F.col("later"), F.col("after"))
    pre_shift = (overall[0] - post_shift[0], overall[1] - post_shift[1])
    log_likelihood_ratio = (
        _log_likelihood(*post_shift)
        + _log_likelihood(*pre_shift)
        - _log_likelihood(*overall)
    )
    rates = (F.try_divide(*post_shift), F.try_divide(*pre_shift))
    is_significant = (F.greatest(*rates) > SHIFT_FACTOR * F.least(*rates)) & (
        log_likelihood_ratio > SHIFT_EVIDENCE
    )
    shifted_level = F.max_by(
        rates[0],
        F.when(is_significant & (F.col("age") > SHIFT_DAYS), log_likelihood_ratio),
    )
    level = F.coalesce(shifted_level, F.max(F.try_divide(*overall)), F.lit(0.0))
    return history.withColumns(window_aggs).groupBy("org_id").agg(level.alias("level"))


def _log_likelihood(count: Column, exposure: Column) -> Column:
    return zero_if_null(count * F.log(F.try_divide(count, exposure)))


def _encode_day_types(start_date: date, offsets: np.ndarray) -> np.ndarray:
    """Encode each date's (weekday, day of month) pair as a single integer."""
    days = np.datetime64(start_date) + offsets
    return (start_date.weekday() + offsets) % 7 * 31 + (
        days - days.astype("datetime64[M]")
    ).astype(int)


def _fit_calendar_profile(
    day_types: np.ndarray, daily_totals: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate the relative volume of each day type with Poisson regression.

    The baseline is a centred four-week rolling median, so that trend is not mistaken for a calendar effect.
    """
    baseline = np.median(
        sliding_window_view(np.pad(daily_totals, 14, "symmetric"), 29), axis=1
    ).clip(min=1)
    counts, exposure = (
        np.bincount(day_types, weights * values, 7 * 31)
        for values in (daily_totals, baseline)
    )
    exposure *= counts.sum() / exposure.sum()
    weekday, day = np.divmod(np.arange(7 * 31), 31)
    turn_of_month = day[:, None] + 1 == TURN_OF_MONTH
    design = np.column_stack(
        [
            np.ones(len(day)),
            weekday[:, None] == np.arange(7),
            turn_of_month.any(axis=1),
            turn_of_month,
        ]
    )
    effects = np.zeros(design.shape[1])
    for _ in range(25):
        expected = exposure * np.exp(design @ effects)
        hessian = design.T @ (design * expected[:, None]) + SHRINKAGE * np.eye(
            len(effects)
        )
        effects += np.linalg.solve(
            hessian, design.T @ (counts - expected) - SHRINKAGE * effects
        ).clip(-1, 1)
    return np.exp(design @ effects)
