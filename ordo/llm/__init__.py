"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` binds them to the tables ``documents``, ``pages``, ``labels`` and
``benchmark`` stored under one folder. Nothing else in the library imports
this package.
"""
