"""Text corpus preparation for language-model training: archives, extraction, filters, deduplication and token files.

Document operators read the ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Every row is a separate document, even if its ``doc_id`` is null or duplicated.
* Other columns are never read, so their names cannot collide. Reports omit them; filters return rows unchanged.
* Empty input produces empty output.
"""

from pyspark import cloudpickle

import clicktraits

# Pickle the definitions that task functions use by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(clicktraits)
