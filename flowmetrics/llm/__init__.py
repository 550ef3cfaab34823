"""Preparation of language-model training text on Spark.

Each module holds one operator over a table of documents (or web pages).
Operators read only the columns they are told to use, so other columns may
have any name and type.  Intermediate tables go to the shared folder named
by ``spark.checkpoint.dir``.
"""
