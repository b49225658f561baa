"""Readers: broker frames, JSON-lines dumps, delimited staging files, generic formats."""
