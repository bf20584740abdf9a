"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where it matters,
``source``) and returns a DataFrame; :mod:`lakestar.llm.queries` applies each of them to a
whole ``documents`` table with production settings.
"""
