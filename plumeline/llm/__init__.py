"""Text preprocessing for LLMs: filtering, deduplication, redaction, formatting and tokenization.

See README.md in this directory for the operators. They share these conventions:

- Documents have `doc_id` and `text` columns. Text is processed in full; null is treated as empty.
- Operators that add columns preserve all rows and all other columns, regardless of name. An input
  column with the same name as an added column is overwritten.
- Lineage is truncated only with reliable checkpoints, so jobs tolerate executor loss at any time.
"""
