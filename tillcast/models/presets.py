"""Model presets of the forecast jobs."""

from __future__ import annotations

from dataclasses import replace

from tillcast.models.trend import Regressor, TrendSpec

# Daily weather and calendar regressors of the 16-day forecast.
DAILY_REGRESSORS = ("temp", "wind_speed", "wind_deg", "rain", "clouds", "holiday", "inflation_rate")
# Every daily covariate of the feature table.
ALL_DAILY_COVARIATES = ("temp", "humidity", "wind_speed", "wind_deg", "rain", "clouds", "holiday",
                        "inflation_rate", "consumption_climate", "lockdown", "unemployment")
# Observed weather regressors of the hourly forecast.
HOURLY_REGRESSORS = ("temp", "humidity", "wind_speed", "rain_1h", "clouds_all")
# Those of them that are 0/1 flags.
FLAGS = ("holiday", "lockdown")


def plain_regressors(names: tuple[str, ...], prior_scale: float = 10.0) -> tuple[Regressor, ...]:
    """Regressors that share one prior scale and take the model's mode."""
    return tuple(Regressor(n, prior_scale, binary=n in FLAGS) for n in names)


# The 16-day forecast: saturating growth capped at 1.2 x the largest training
# revenue, multiplicative yearly (order 12) and weekly seasonality, priors 0.1.
DAILY16 = TrendSpec(growth="logistic", changepoint_prior=0.1, seasonality_prior=0.1,
                    seasonality_mode="multiplicative", yearly=12, weekly=3, cap_factor=1.2,
                    regressors=plain_regressors(DAILY_REGRESSORS))

# The 7-day baseline: library defaults, no regressors.
BASELINE = TrendSpec()

# The tuned daily model: per-regressor modes and prior scales.
TUNED_REGRESSORS = (
    Regressor("temp", 5.0, "additive"), Regressor("wind_speed", 0.1, "additive"),
    Regressor("wind_deg", 0.1, "additive"), Regressor("clouds", 0.1, "additive"),
    Regressor("holiday", 0.1, "additive", binary=True), Regressor("rain", 0.5, "multiplicative"),
    Regressor("inflation_rate", 0.1, "multiplicative"))
DAILY_TUNED = TrendSpec(changepoint_prior=0.1, seasonality_prior=0.1,
                        seasonality_mode="multiplicative", yearly=12, weekly=3,
                       regressors=TUNED_REGRESSORS)

# The hourly forecast: linear trend, priors 0.5 / 0.1, five weather regressors.
HOURLY = TrendSpec(changepoint_prior=0.5, seasonality_prior=0.1,
                   regressors=plain_regressors(HOURLY_REGRESSORS))
# The same with a trend that saturates between 0 and 500, against negative forecasts.
HOURLY_SATURATING = replace(HOURLY, growth="logistic")
HOURLY_CAP = 500.0

# Seasonality-only models fitted per shop.
MULTIPLICATIVE = TrendSpec(changepoint_prior=0.1, seasonality_prior=0.1,
                           seasonality_mode="multiplicative", yearly=12, weekly=3)
LOGISTIC = TrendSpec(growth="logistic", changepoint_prior=0.1, seasonality_prior=0.1,
                     seasonality_mode="multiplicative", yearly=12, weekly=3, cap_factor=1.2)
