"""Source data profiling to help curators decide what to map."""
