"""DataFrame-to-DataFrame transforms: parsing, validation, counting, keying,
offset bookkeeping, serving-table merges, joins and user code hooks."""
