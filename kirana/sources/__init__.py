"""Sources and sinks: raw readers, schema checks, lineage and table storage."""
