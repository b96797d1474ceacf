"""Scalar helpers: JSON judging and text forms, and shared column expressions."""
