"""Sources and sinks: input tables, text lines, message topics and the console."""
