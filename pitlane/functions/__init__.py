"""Column-level helpers: naming, lineage stamps, parsing and display texts."""
