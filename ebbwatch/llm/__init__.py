"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenisation.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
an operator documents otherwise, edge cases are handled as follows:

* Null text is treated as an empty string. Text is never truncated.
* Null ids sort last. Rows with the same id are ordered by a hash of their text.
* Rows with the same id and text are treated as one document, and each row receives its result.
* Other columns pass through unchanged, regardless of name. A column is overwritten only if its
  name matches a documented output column.
* Empty input produces an empty DataFrame with the usual output schema.
"""
