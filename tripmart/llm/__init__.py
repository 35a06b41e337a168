"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents; `queries` applies them
to the tables of a folder. Nothing else in the library imports this package.
"""
