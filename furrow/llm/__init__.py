"""Preparing text for language-model training: scoring, de-duplicating, cleaning and mixing documents.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to a tables folder. Executors import this package,
so ship it with the job (``--py-files``) where it is not installed.
"""
