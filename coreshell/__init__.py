"""Densest-layer analysis of large graphs on Spark: k-core decomposition and friends."""
