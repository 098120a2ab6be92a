"""Readers and writers. Paths are passed to Spark unchanged, so any file system that Spark supports can be used."""
