"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``, ignore its other columns, and
return a new DataFrame keyed by ``doc_id``. Nothing else in the library depends on this package.
"""
