"""Preparing web text for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``source``)
or of pages (``page_id``, ``url``). ``corpus_jobs`` runs them over the tables of a folder.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run inside tasks travel with them, so executors need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
