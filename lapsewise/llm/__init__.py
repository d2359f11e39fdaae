"""Preparing text corpora for language-model training: cleaning, deduplicating, scoring and tokenizing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they handle edge cases as follows:

- Null text is treated as empty, and long text is never truncated.
- Every input row produces one output row, including duplicates and rows with null ids. Empty input gives empty output.
- Other columns are never read. When they are passed through, an output column overwrites one of the same name.

``queries`` applies each operator to a directory of tables. Nothing else in the library imports this package.
"""

import sys

from lapsewise.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
