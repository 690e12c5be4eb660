"""Iterative algorithms on the graph of payments between accounts."""
