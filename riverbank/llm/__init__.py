"""Operators for preparing language-model training data.

Each module holds one operator and one ready-made query over a folder of tables.  An
operator takes a DataFrame with an id column and a text column (other columns are ignored,
whatever their names) and returns a DataFrame keyed by ``doc_id``.
"""
