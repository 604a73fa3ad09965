"""DataFrame-to-DataFrame transformations, independent of table paths."""
