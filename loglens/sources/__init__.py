"""Log line sources and report sinks."""
