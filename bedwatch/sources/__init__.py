"""Sources and sinks: landed tables, API response parsing, topic records and storage."""
