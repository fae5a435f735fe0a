"""Readers for files, tables and streams, and the layouts that parse lines into typed rows."""
