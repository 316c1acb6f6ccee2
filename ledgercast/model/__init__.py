"""Gradient-boosted quantile trees: distributed training, scoring and feature attribution."""
