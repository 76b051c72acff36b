"""Reusable multi-step operators: deduplication, cross-survey linkage, quantiles and models."""
