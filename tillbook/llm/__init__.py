"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they compare documents.
Unless documented otherwise, every operator follows these conventions:

- All input rows and columns are preserved, and output columns are added. An output column overwrites an input
  column of the same name; no other column names are reserved.
- Null text is treated as an empty string. Text is never truncated.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Rows with the same ID and text are treated as one document and get the same result. Rows that share only an ID
  are distinct documents, ordered arbitrarily but deterministically. Null IDs sort last.
- Empty input produces an empty result with the same columns.
"""
