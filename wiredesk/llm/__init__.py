"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

Nothing else in wiredesk depends on this subpackage. Its README describes the operators.
"""

import sys

from pyspark import cloudpickle

# Lets the tasks run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
