"""Preparing large text corpora for language-model training.

Each module holds one operation on a table of documents, pages or vectors;
``queries`` applies them to a folder of tables.  Functions that run inside
tasks are shipped by value, so executors need numpy and pyarrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
