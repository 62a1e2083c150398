"""Operators for preparing text corpora as model training data.

Each module holds one operator that works on any DataFrame of documents and, at
its end, the job that applies it to the ``documents`` table of a folder.
Operators read columns ``doc_id`` and ``text``; other columns pass through or are
ignored, whatever their names.
"""
