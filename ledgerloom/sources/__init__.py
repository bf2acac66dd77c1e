"""Sources and sinks: raw export tables, typed loads, config tables, writes."""
