"""Sources and sinks: stored tables, market pages and the listing topic."""
