"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`, and follows these
conventions unless documented otherwise:

- Null text is treated as an empty string. Text is never truncated.
- Each input row is a document. `doc_id` may be null or duplicated, and rows with the same
  `doc_id` and text get the same result.
- Other columns are never read. Added columns overwrite existing columns of the same name.
- Empty input produces an empty result with the usual schema.
"""
