"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames. ``queries`` binds the operators
to the tables ``documents``, ``benchmark``, ``labels``, ``pages`` and
``conversations`` of a data folder.
"""
