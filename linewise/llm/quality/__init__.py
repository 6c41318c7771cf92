"""Document quality classification using regularised quadratic discriminant analysis of text statistics."""
