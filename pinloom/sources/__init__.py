"""Sources: the landed tables, the message topic (batch or stream) and the raw archive."""
