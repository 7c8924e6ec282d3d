"""Sources: the operational database, raw-layer files and the feed service."""
