"""Churn classifiers: training, selection, calibration, explainability and persistence."""
