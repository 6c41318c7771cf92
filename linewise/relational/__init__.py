"""Domain-agnostic join, union and window helpers that preserve parallelism on skewed keys."""
