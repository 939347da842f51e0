"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. ``queries`` holds the thin jobs
that apply them to the ``documents`` and ``pages`` tables of a folder.
"""
