"""Regression models fitted in distributed passes over the data.

Each pass is one Spark job that aggregates the likelihood, gradient and information matrix over all partitions. Patient
rows stay on the executors, so the data collected to the driver scales with the model size, not the cohort size.
"""
