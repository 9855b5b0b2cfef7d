"""Training data preparation from crawled text: extraction, filtering, deduplication and mixing.

Nothing else in the library imports this package. Its operators follow these conventions:

* A document is a row with an integer ``doc_id`` and a ``text``. Rows with the same id but different
  text are distinct documents, and null ids sort last.
* An operator that annotates a table returns each input row once, with all its columns. An input
  column with the same name as an output column is overwritten; no other names are reserved.
* Intermediate tables are written to ``spark.checkpoint.dir`` and all randomness is hash-based, so
  losing an executor only requires retrying its tasks and reruns are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed. Code that runs in a task must
# therefore not depend on the rest of the library, and must capture models in its closure.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
