"""Pipelines for the two generations of ratings, each from source tables to final grades."""
