"""Reading and writing the archive, the count table, feeds and result lines."""
