"""Data-quality reports on the sources and on the built tables."""
