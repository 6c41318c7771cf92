"""A random forest that predicts a segment's scheduled duration."""
