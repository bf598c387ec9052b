"""Column-level functions: keys, hashes and cleaning rules."""
