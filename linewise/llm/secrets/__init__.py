"""Detect credentials in text using regular expressions and a token-level conditional random field."""
