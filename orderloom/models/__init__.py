"""Lightweight imputation and forecasting models, fitted by aggregation so that results are reproducible."""
