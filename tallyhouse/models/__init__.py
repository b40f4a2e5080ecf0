"""Forecasting, scoring and clustering models trained on order history."""
