"""Forecasting and machine learning models, trained and applied with Spark."""
