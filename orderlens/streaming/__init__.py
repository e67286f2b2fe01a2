"""The loads as Structured Streaming jobs over landed dump files."""
