"""Relational building blocks shared by the analyses: ranking and top-k, size-checked joins,
partition profiles and global numbering, keyed merges, and record schemas."""
