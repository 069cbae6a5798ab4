"""Text sources and sinks: exported part files, edge lines, clusterings, matchings."""
