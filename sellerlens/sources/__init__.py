"""Sources and sinks: landed feeds, envelopes, zipped CSV reports and the table store."""
