"""Operators for preparing text corpora used to train language models.

Each module holds one operator with a general interface and a job that
applies it to a folder of tables (``documents``, ``pages``, ``benchmark``).
Nothing else in the library imports this package.
"""
