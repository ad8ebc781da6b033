"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. See its ``README.md`` for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch helpers by value, so executors don't need the package installed. Task code must
# therefore import helpers by name: referencing a module would serialise everything it imports.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
