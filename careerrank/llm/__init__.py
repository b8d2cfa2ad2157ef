"""Filter, deduplicate, mix and encode a text corpus for language model training.

All operators take a DataFrame with ``doc_id`` and ``text`` and follow the same contract:

- NULL text is treated as an empty string, and text is processed without truncation.
- A NULL or duplicate ``doc_id`` is passed through; each input row is scored on its own text.
- Empty input produces an empty result with the usual schema.
- Additional columns do not affect the result, regardless of their names.
"""

from careerrank.session import register_module_by_value

register_module_by_value(__name__)
