"""Churn model training, calibration, scoring and score explanations, based on gradient-boosted trees."""
