"""Scalar column rules built from Spark's own expressions."""
