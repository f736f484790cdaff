"""Corpus preparation for language-model training: de-duplication, filtering, scoring, mixing and formatting."""
