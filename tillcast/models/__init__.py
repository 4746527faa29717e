"""Forecast models: design features, the trend-and-seasonality fitter, challengers."""
