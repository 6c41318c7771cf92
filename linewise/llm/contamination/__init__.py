"""Benchmark decontamination using phrase search over a positional inverted index of the corpus."""
