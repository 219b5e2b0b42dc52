"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that annotate documents return one row
per input row, with the input columns (or only those listed in ``keep``) followed by the added columns. An added column
replaces any input column of the same name.
"""
