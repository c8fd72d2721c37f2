"""Preparing text for training language models: filters, near-duplicates, formatting, mixing and archives."""
