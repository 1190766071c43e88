"""Operators: canonical lines, revenue reports, series features, folds, errors and the forest."""
