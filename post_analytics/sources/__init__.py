"""Sources and sinks: table readers, landed JSON, archive layouts, GeoJSON."""
