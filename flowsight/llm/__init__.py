"""Preparation of text corpora for language-model training: cleaning, deduplication,
decontamination, scoring, formatting, tokenising and vector search."""
