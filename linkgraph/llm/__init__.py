"""Operators that prepare text for training language models, over a table of documents."""
