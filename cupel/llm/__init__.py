"""Text preprocessing for language-model training: filtering, deduplication, mixing, formatting and sharding.

Operators resolve their input columns by name: ``doc_id``, ``text``, ``source`` and ``lang``. Operators that return
input rows pass all other columns through regardless of name, except that an added column replaces an existing one
of the same name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
