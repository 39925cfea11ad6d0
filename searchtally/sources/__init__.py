"""Readers: stored tables, collector log files, message topics (Kafka or a
stored export), small local rows, and SQL registration of the archive."""
