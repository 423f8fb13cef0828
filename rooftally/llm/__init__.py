"""Prepare text corpora for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Null text is treated as an empty string, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that filter rows or add columns pass all other columns through. An existing column with
  the same name as an added column is replaced, as with ``withColumn``.
- Reports return only the columns listed in their docstrings.
- Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
