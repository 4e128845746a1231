"""DataFrame transformations for search, ranking, prompts and model calls."""
