"""Sources and sinks: landed tables, text catalogues, archive files, the stored tables."""
