"""Operators that turn a raw document table into language-model training data.

Each module holds one operator with a general interface; :mod:`.jobs` has the
ready-made jobs over the ``documents``, ``labels`` and ``embeddings`` tables.
Nothing outside this package imports it.
"""
