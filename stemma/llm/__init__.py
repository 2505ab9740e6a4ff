"""Operators for preparing text corpora that language models learn from.

Each module holds one operator with a general DataFrame interface;
``stemma.llm.queries`` applies them to the tables of one folder.
"""
