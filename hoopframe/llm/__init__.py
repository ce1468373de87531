"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text``. Operators that add columns overwrite existing columns with the
same name and preserve the rest. Nothing else in the library imports this package.
"""

from hoopframe.session import register_pickle_by_value

register_pickle_by_value(__name__)
