"""Text corpus preparation for language models: extraction, filtering, deduplication, mixing and tokenization.

Operators are DataFrame-to-DataFrame functions. Documents are rows with `doc_id` and `text` columns.
Both may be null or duplicated, and null text is treated as empty. Other columns may have any name:
an operator either ignores them or passes them through, overwriting only its documented output columns.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
