"""Readers and writers: landed tables, statistics responses, CSV hand-offs, JDBC."""
