"""Preparing text for language-model training: filters, deduplication, extraction, mixing and tokens."""
