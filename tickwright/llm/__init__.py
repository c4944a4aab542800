"""Text preprocessing for language-model training: filtering, cleaning, deduplication and packing.

Nothing else in the library imports this package. Its operators share these conventions:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Operators that evaluate or transform rows preserve all input rows, including duplicates, and all
  input columns. A column is overwritten only if it has the same name as an output column.
- Operators that compare documents store their intermediate tables in ``spark.checkpoint.dir``.
"""
