"""Profiling of the raw sources before imputation or filtering."""
