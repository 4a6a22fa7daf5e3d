"""Preparation of text corpora for language-model training, as Spark jobs over a ``documents`` table.

Each module holds one operator with its own interface; ``queries`` applies them to the whole
``documents`` table of a folder. Words are runs of characters other than ASCII white space
throughout, and a null text counts as an empty one unless a docstring says otherwise.
"""
