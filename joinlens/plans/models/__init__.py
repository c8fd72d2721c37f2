"""Learned and statistical reports: outcome models, fee anomalies, volume forecast, customer segments.

Each report reduces the replica to its current state with aggregates, then
fits a model with Spark ML or with aggregates over the data, so fitting runs
on the cluster and only model parameters (coefficients, cluster centres)
reach the Spark driver.
"""
