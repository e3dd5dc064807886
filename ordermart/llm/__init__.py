"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to whole tables.  Nothing else in the package imports this one.
"""
