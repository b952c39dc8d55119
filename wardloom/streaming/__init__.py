"""Streaming tables that are updated incrementally as source files arrive."""
