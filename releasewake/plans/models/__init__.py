"""Fitted models: forecasts, classifiers, clusters, topics and recommendations."""
