"""Preparation of text and embedding corpora for language-model training.

Every operator is a function from DataFrame to DataFrame (or a column expression) with its
own parameters; ``queries`` applies them to the stored tables with production settings, and
``corpus_pipeline.py`` beside the package chains five of them.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's Python code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
