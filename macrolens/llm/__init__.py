"""Preparing text for language-model training at corpus scale.

Every module holds one operation on tables of documents or pages; ``queries``
applies each of them to the tables of a folder. The usual column names are
``doc_id`` and ``text``; other columns are ignored or passed through.
"""
