"""Prepare a text corpus for language-model training: filter, deduplicate, anonymize, mix, pack and encode it.

Operators take DataFrames with ``doc_id`` and ``text``, and read no other columns unless documented. Additional
columns may have any name. Nothing else in the library depends on this package.

Each operator is one module of Spark transformations. Its executor-side logic is in separate modules, in parentheses:

- ``exact_duplicates``, ``mixing`` and ``packing``
- ``quality`` (``statistics``)
- ``near_duplicates`` (``probminhash``, ``near_links``)
- ``repeats`` (``anchors``, ``suffixes``)
- ``neighbours`` (``projections``, ``kdtree``)
- ``language`` (``language_model``, ``crf``)
- ``privacy`` (``entities``, ``surrogates``, ``names``)
- ``token_files`` (``tokenizing``)

``documents``, ``steps``, ``texts`` and ``arrays`` are shared utilities, and ``jobs`` runs the operators on a
directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
