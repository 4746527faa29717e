"""tillcast: shop-revenue forecasting and time-series analytics on Spark.

Till lines are rolled up into daily and hourly revenue per shop, enriched with
observed weather, weather forecast vintages, holidays, economic step series,
lockdown periods and foot traffic, and then forecast, backtested, tuned and
profiled.  Every operator is a DataFrame -> DataFrame function; model fitting
runs per group on executors through Arrow-batched pandas functions.
"""

__all__ = ["session", "sources", "functions", "operators", "models", "plans", "streaming"]
