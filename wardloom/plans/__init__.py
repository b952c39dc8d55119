"""Jobs that write output: single-table builds, configured runs, incremental updates and version comparisons."""
