"""Forecasting, scoring and segmentation models built on order, delivery and payment data."""
