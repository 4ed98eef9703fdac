"""Table readers, text-file sources and text-file sinks."""
