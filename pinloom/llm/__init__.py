"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents (``doc_id``, ``text``,
``lang``, ``source``): a general operator, and a job that applies it to the
``documents`` table of a dataset folder.
"""
