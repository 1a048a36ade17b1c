"""Readers and writers: feed tables, broker records, CSV archives, JSON feeds, HTTP, sinks, state tables."""
