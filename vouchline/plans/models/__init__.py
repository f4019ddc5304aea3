"""Predictions, segments and forecasts."""
