"""Test helpers: small inputs, row comparison and naive reference implementations of the jobs."""
