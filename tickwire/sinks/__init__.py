"""Sinks: keyed tables, cell tables, document tables, text logs, topics and the console."""
