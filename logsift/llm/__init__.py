"""Operators that prepare text, vectors and web pages as language-model training data."""
