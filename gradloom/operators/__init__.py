"""DataFrame transformations. They write no output other than intermediate checkpoints."""
