"""Fit, tune, backtest and apply forecast models for every node in the hierarchy.

Spark represents nodes, hyperparameter candidates and folds as rows, computes error metrics and selects the best
candidates. Only the numerical model code runs in NumPy, on Arrow batches on the executors.
"""
