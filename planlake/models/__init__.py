"""Churn, recommendation, segmentation, forecasting and anomaly models trained on the archive."""
