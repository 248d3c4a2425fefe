"""LLM inference: prompt rendering, model calls with retries, and completion parsing.

Prompts are rendered and completions are parsed in the JVM. Only the model call runs in Python.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
