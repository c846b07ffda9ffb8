"""Operators that prepare a text corpus for training language models.

Each module holds one operator over a table of documents (an id, a text and any
further columns). ``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
