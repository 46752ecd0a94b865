"""Text corpus preprocessing for language model training: filtering, deduplication, scanning and tokenisation.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless its
docstring says otherwise:

- null text is treated as empty, and long text is never truncated;
- rows with the same id and text are treated as one document, and each row gets that document's result;
- other columns are ignored regardless of their names and values, and operators that return
  documents pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
