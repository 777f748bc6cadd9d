"""Operators for preparing language-model training data: text, embeddings and their corpora."""
