"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with ``doc_id`` and ``text`` and read no other columns unless documented.
They share three rules: null text is treated as empty, rows with a null ``doc_id`` are dropped
because they cannot be reported on, and rows with the same ``doc_id`` count as one document. If
those rows have different texts, scores, spans and pieces are still computed per row, but a filter
that rejects one row drops them all.

Nothing else in the library depends on this package.
"""

from quoteloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
