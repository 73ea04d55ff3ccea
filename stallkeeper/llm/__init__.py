"""Corpus preparation for language-model training: extraction, filtering, deduplication, search and mixing.

Documents have the columns `doc_id` and `text`. Unless documented otherwise, operators follow these conventions:

- An operator returns its input rows with its output columns added. Other columns pass through, and
  an existing column with the same name as an output column is overwritten.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Documents are identified by the composite key (`doc_id`, `text`), so null or duplicate ids are safe.
  Rows with the same key are duplicates of one document and get the same result.
- Empty input produces an empty result with the usual schema.
- Results are deterministic and independent of row order and partitioning, so failed tasks can be retried.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
