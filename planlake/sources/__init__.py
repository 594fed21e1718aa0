"""Readers and writers for input tables, the landing zone, the topic and warehouse tables."""
