"""Operators that prepare a text corpus for language model training.

All operators take and return DataFrames, and handle edge cases consistently:

* They read only the columns listed in their docstrings. Other columns, regardless of name, are ignored
  by reporting operators and passed through unchanged by operators that filter or rewrite documents.
* Null text is treated as empty, and texts are never truncated.
* Ids are not primary keys and may be null or duplicated. Reports have one row per input row.
* Empty input produces an empty result with the usual schema.

Texts are rescanned rather than shuffled, so the input must be deterministic, such as a persisted table.
Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
