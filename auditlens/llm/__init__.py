"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame
that reads whole texts of a document table (``doc_id, text, lang, source``)
or a page table (``page_id, url, html``).  ``queries`` applies the operators
to a folder of tables.
"""
