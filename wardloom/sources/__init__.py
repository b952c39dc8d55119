"""I/O and staging for source tables, vocabularies and output directories."""
