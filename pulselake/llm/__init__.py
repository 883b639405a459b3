"""Operators that turn a text corpus into training data for language models.

No other part of the library depends on this package. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Except for filters, each input row produces one output row, including duplicate rows.
- Other columns pass through unchanged. An output column replaces any input column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
