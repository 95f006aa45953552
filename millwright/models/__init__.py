"""Preprocessing, training, tuning, persistence and scoring for the failure classifiers and anomaly detector."""
