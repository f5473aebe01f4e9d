"""Column-level helpers: patterns, text casts, shapes and match keys."""
