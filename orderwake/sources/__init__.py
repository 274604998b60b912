"""Sources and sinks: tables, topics, stored logs, keyed tables and external systems."""
