"""DataFrame-to-DataFrame transformations.

Many accept a ``scope``: columns, such as an archive ID, that namespace stop and trip IDs.
With a scope, a single call can process any number of independent feeds.
"""
