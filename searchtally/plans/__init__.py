"""Named jobs: each takes (spark, base), the folder of stored tables, and
returns its result as a DataFrame."""
