"""Readers and writers for text files, exports, the database and tables persisted across runs."""
