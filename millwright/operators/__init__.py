"""DataFrame-to-DataFrame transformations that take no input or output paths."""
