"""Text preprocessing operators for language model training.

They share these conventions:

- A *word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- An operator that adds columns preserves all input rows, including duplicates, and all input columns. An input column
  with the same name as an added column is overwritten; no other names are reserved.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only reruns its active tasks.

Nothing else in the library imports this package.
"""
