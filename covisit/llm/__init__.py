"""Preparation of text, page and embedding tables for language-model training."""
