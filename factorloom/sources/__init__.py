"""Data sources and sinks: tables, text directories, the message topic and versioned outputs."""
