"""Sources and sinks: delivered tables, CSV extracts, CSV export, warehouse loads."""
