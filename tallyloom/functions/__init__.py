"""Cohort predicates, survey definitions and weighted estimators as Spark Columns."""
