"""DataFrame transformations between layers, and skew-resistant building blocks for jobs."""
