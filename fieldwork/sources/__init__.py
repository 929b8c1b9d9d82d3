"""Readers and parsers: raw lines in, typed tables out."""
