"""searchtally: search-click log analytics on Spark, in batch and as streams.

The package cleans and parses raw collector lines, counts search terms and
words, archives records under a user-and-time row key, serves live counts to
a relational table, and tracks and resumes message-stream positions.  Every
job is a DataFrame plan; the same transforms serve batch and streaming input.

Layout:

* ``functions``  column expressions (delimiter cleaning, field splitting,
  bracket removal, charset decoding)
* ``sources``    readers for stored tables, rolled log files, message topics
  and the wide-column archive export
* ``operators``  DataFrame-to-DataFrame transforms (parsing, validation,
  counting, keying, offset bookkeeping, serving-table merges)
* ``sinks``      writers: archive, serving table, JDBC, files, topics, user writers
* ``streaming``  Structured Streaming jobs built from the operators
* ``plans``      named batch and streaming jobs over a folder of tables
"""

from searchtally.session import build_session, run_dir, work_dir

__all__ = ["build_session", "run_dir", "work_dir"]
