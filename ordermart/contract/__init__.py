"""The order event data contract: parse, validate, decode and repair raw messages."""
