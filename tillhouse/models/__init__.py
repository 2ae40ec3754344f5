"""Forecasting and segmentation models fitted on Spark."""
