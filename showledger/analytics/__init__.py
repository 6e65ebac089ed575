"""Approximate aggregations and models on the order fact table, for cases where exact reports are slow or infeasible."""
