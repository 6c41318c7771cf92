"""Near-duplicate detection: similarity sketches, banding, and exact verification in bounded tiles."""
