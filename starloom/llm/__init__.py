"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. All operators follow these conventions:

* Column names are passed as arguments. An output column overwrites an input column of the same
  name, and all other input columns pass through, regardless of their names.
* Texts are processed in full. Null text is treated as empty unless documented otherwise.
* An empty DataFrame produces an empty result with the usual schema.
"""
