"""Reusable DataFrame operators: batch rejection, deduplication, the
product-to-sales pairing, ranking and quantiles."""
