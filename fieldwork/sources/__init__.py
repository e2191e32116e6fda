"""Readers, parsers and writers: raw lines in, typed rows out, and the text formats the jobs write."""
