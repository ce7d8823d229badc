"""Operators that turn raw text, web pages, chats and embeddings into training data for language models.

Each module holds one operator, and ``jobs`` applies them to whole tables. Nothing else in the library
depends on this package.

Operators that add columns pass all other columns through. An existing column with the same name is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
