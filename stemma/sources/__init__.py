"""Readers and writers: decoded sheets, CSV text, archives and stored tables."""
