"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that add columns preserve all rows and all other columns. An input column with the
  same name as an added column is replaced; no other name collisions can occur.
- Reused intermediate results are saved under ``spark.checkpoint.dir`` and survive executor loss.
"""
