"""Readers and writers: tables, files, topics, the deal feed, the archive and keyed tables."""
