"""Sources and sinks: the event topic and stored tables."""
