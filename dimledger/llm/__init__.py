"""Text preprocessing for language model training.

Each module provides one DataFrame operator, and ``plans`` runs them on a folder of tables. The
operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- Ids and entire rows may be null or duplicated. A report has one row per input row.
- Other columns are passed through. An output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
