"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, `docs` has the columns `doc_id` (an integer) and `text`, and

- null text is treated as empty, and texts of any length are processed without truncation;
- words are delimited by space, tab, line feed, vertical tab, form feed and carriage return;
- rows that share a `doc_id` are duplicates of one document;
- other columns are ignored or passed through, and any with the same name as an output column is overwritten;
- empty input produces an empty result.
"""
