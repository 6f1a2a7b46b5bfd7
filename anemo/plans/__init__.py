"""Whole jobs composed from the operators, each taking (spark, data_dir, ...)."""
