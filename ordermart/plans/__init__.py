"""Datasets, reports, histories and builds composed from the operators."""
