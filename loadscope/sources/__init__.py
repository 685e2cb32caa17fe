"""Table readers, file-format readers and writers, the tree lister and keyed tables."""
