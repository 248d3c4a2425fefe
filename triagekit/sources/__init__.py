"""Data sources and sinks: streams, archives, exports and stored tables."""
