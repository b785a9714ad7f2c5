"""Composed jobs: the feature table, the modelling table, splits, forecasts and audits."""
