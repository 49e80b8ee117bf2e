"""Operators that prepare a text corpus for training language models.

Nothing else in racklens imports this package. `jobs` applies each operator to its table.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
