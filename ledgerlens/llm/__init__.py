"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``); ``corpus_jobs`` applies them to a folder of tables.
"""
