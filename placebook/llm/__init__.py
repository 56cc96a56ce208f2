"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. See README.md in this directory for the
list of operators and how each one scales.
"""
