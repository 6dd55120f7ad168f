"""Structured Streaming: landed files in, scored rows out, running monitors."""
