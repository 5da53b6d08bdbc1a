"""LLM training data preparation: text extraction, scanning, filtering, deduplication, mixing and tokenisation.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import tallyhouse

# Pickle task helpers by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tallyhouse)
