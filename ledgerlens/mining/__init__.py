"""Unsupervised rule mining on Spark: model matrix, anomaly scores, clusters, trees, rules."""
