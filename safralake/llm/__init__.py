"""Operators that turn a text corpus into training data for language models.

Filtering: ``quality_rules``, ``quality_classifier``, ``decontamination``, ``secret_scan``.
Deduplication: ``minhash``, ``substring_dedup``. Tokens: ``token_counts``, ``packing``,
``token_store``. Formats: ``warc``, ``chat``. Auditing: ``lexical_search``, ``manifest``.
``queries`` applies them to the tables in a source directory.

Unless documented otherwise, operators read only ``doc_id`` and ``text``, so other columns may have
any name. Null text is treated as empty, and empty input returns an empty DataFrame with the usual
schema.
"""

from safralake.session import register_pickle_by_value

register_pickle_by_value(__name__)
