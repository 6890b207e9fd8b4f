"""Preparation of text corpora for language-model training.

Documents have an integer ``doc_id`` and a ``text``; pages have an integer ``page_id``, a ``url`` and ``html``. Every
operator processes the full text, treats null text as empty and returns an empty result for an empty table. Reporting
operators return one row per input row, including duplicates and null ids, and read only the columns they name.
Operators that filter or edit preserve the input columns, regardless of their names.
"""
