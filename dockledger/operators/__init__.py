"""DataFrame transformations. Each can process any number of runs in a single call."""
