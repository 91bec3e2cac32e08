"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Every operator takes a DataFrame with `doc_id` (an integer) and `text`, and processes the full text.
All operators follow these conventions:

* Null text is treated as an empty string, and empty input produces an empty result.
* Where order matters, documents are ordered by `doc_id`, nulls last.
* An operator that adds columns overwrites input columns with the same names and passes the others
  through, regardless of name or content.

Each operator documents how it handles ties and duplicate rows.
"""
