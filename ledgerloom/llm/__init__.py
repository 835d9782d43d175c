"""Operations on text corpora for language-model training data."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the library needs to be
# installed where the session is created and nowhere else.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
