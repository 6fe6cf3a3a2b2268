"""Sinks: the keyed serving table, the object archive, JSON Lines compaction, the topic, quarantines."""
