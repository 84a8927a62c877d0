"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Reporting operators return
only ``doc_id`` and their output columns. Operators that filter or reorder a corpus preserve all
input columns, regardless of name; an added column overwrites an existing one with the same name.

Nothing else in the library depends on this package.
"""
