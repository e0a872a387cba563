"""Estimators for feature preparation, feature selection, classification and hyperparameter tuning."""
