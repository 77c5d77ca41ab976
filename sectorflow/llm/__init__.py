"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD;
- texts are never truncated;
- a null or duplicate ``doc_id`` is passed through, with one output row per input row;
- other columns are never read, so their names cannot collide with output columns;
- empty input produces an empty result with the same output schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each task, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
