"""Fitting, training and scoring of forecasters. Spark partitions the samples, and each task computes with NumPy."""
