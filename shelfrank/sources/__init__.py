"""Data sources and sinks: text files, stored tables, the message feed and connectors."""
