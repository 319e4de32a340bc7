"""Preparing text corpora for language-model training: cleaning, de-duplication,
decontamination, formatting and mixing of documents at cluster scale."""
