"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

These jobs accept arbitrarily late data, so they use no watermark and their state grows with the number
of distinct keys. ``runtime.session.build_session`` therefore configures the RocksDB state store.
"""
