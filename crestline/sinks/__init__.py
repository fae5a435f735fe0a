"""Sinks for documents, key-value text, rejected lines and tables maintained by upserts."""
