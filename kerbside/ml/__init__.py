"""Rider segmentation and ride anomaly detection.

Spark partitions the rows and aggregates the partial results; NumPy does the computation on each Arrow batch. Only
models are collected or broadcast, and their size depends on their hyperparameters rather than on the data volume.
"""
