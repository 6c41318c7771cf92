"""Main text extraction from web pages, using per-host consensus on container paths."""
