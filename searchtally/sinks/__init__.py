"""Writers: the archive, rolled log files, replay-safe streaming sinks, the
serving table, JDBC, message topics, consoles and user row writers."""
