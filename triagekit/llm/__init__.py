"""Text preprocessing for language-model training: filtering, deduplication, tokenization and batching.

The operators read ``doc_id`` and ``text`` (or ``vec_id`` and ``embedding``, or ``page_id`` and ``url``).
Extra columns never cause conflicts, regardless of name: reports omit them, and operators that
return the documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
