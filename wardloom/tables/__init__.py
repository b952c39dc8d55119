"""Output tables. Each builder takes :class:`Sources` and returns a lazy DataFrame with the declared schema."""
