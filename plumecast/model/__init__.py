"""Forecasting models: numerical implementations, plus scoring, training and persistence on Spark."""
