"""Text corpus preparation for language model training: scoring, cleaning, deduplication, packing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is processed in full without truncation;
- each input row produces one output row, so duplicate rows and null IDs are preserved;
- other columns pass through, but an output column overwrites an input column of the same name;
- empty input produces an empty result with the same output schema.

:mod:`caretally.llm.jobs` applies each operator to stored tables. Nothing else in the library depends on this package.
"""

from caretally.functions.custom import register_pickle_by_value

register_pickle_by_value(__name__)
