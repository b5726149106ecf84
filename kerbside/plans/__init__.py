"""Batch jobs assembled from the operators; each query takes (spark, root)."""
