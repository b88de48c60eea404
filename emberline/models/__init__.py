"""Forecasting, classification and recommendation models trained on the billing tables."""
