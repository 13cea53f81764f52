"""Preparation of training text for language models, as Spark jobs over a table of documents."""
