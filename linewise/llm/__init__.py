"""Text corpus preparation for language-model training.

Operators take DataFrames with a ``text`` column and, where rows must be identified, an integer
``doc_id``. Operators named ``with_...`` keep every input row and add columns, overwriting any input
column of the same name. Nothing else in the library depends on this package.
"""
