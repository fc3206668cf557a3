"""Operators that prepare web-scale text corpora for training language models.

Nothing else in the library imports this package, so it can be left out of an installation.
"""
