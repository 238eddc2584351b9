"""Data sources and sinks: input tables, vendor downloads, datasets and the catalog."""
