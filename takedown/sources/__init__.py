"""Sources and sinks: declared-schema table reads, stored pages, HTML
extraction and CSV import/export."""
