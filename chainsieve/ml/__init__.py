"""Fraud models: feature preprocessing, four algorithms, hyperparameter tuning and versioned storage."""
