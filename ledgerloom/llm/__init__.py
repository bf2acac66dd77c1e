"""Text-corpus operators for training data: cleaning, de-duplication, packing and search.

Each module holds one operator on DataFrames of documents, vectors or pages.
``queries`` applies them to a folder of tables. Shared rules:

- A null text is an empty text; documents are processed whole.
- Only the columns named by the parameters are read, so further columns never
  clash; repeated rows are processed as separate rows.
- Intermediate tables go to the session's shared folder (``spark.checkpoint.dir``).
"""
