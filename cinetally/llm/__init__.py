"""Corpus preprocessing for language-model training: filter, deduplicate, tokenize and pack.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents
with at least ``doc_id`` (an integer) and ``text``, and handle edge cases consistently:

- Null text is treated as an empty string. Texts are never truncated.
- A null ``doc_id`` is a valid id. When ids are ranked, it ranks last.
- Rows with the same id and text count as one document, and each gets that document's result.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. Operators that return their input columns pass them
  through, except that an output column overwrites an input column of the same name.
"""
