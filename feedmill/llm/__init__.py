"""Operators that prepare a text corpus for training a language model.

Nothing else in feedmill depends on this package. Documents are rows with an integer `doc_id` and a
`text` column. Operators read only the columns they specify, so other columns may have any name.
"""
