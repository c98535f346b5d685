"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenize.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and
returns the same rows with result columns added. Unless its docstring says otherwise, it handles
edge cases as follows.

- Null text is treated as empty, and text is never truncated.
- A null ``doc_id`` is a valid id and sorts first.
- Rows with the same id and text are copies of one document: all are kept and get the same result.
  Rows with the same id but different text are different documents.
- Empty input returns an empty result with the usual schema.
- Other columns pass through regardless of name, but one named like a result column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
