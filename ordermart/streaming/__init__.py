"""Structured Streaming jobs. Watermarks are not used because late events must never be dropped."""
