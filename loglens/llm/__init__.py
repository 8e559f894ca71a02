"""Preparing text for language models: filtering, deduplication, tokenizing, packing and sharding.

Every operator takes a table with the columns doc_id and text and returns a DataFrame. Rows with
null or empty texts are kept and get the defined result their docstring states.
"""

import sys

from pyspark import cloudpickle

# Jobs carry this package's functions to the executors, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
