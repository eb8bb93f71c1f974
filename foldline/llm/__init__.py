"""Operators that turn raw text into language-model training data.

Each module holds one operator with a general interface; :mod:`foldline.llm.jobs`
binds them to the ``documents``, ``benchmark`` and ``labels`` tables.
"""
