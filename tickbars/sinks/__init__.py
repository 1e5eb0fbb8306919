"""Sinks that can be interrupted and retried: archive, keyed store, batch logs, topic and shards."""
