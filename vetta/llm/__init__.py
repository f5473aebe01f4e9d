"""Preparing text corpora for language-model training: filtering, deduplication, decontamination, mixing, scoring."""
