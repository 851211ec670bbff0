"""Storage layer: published CSV outputs, stored tables and scratch space."""
