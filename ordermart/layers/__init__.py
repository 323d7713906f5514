"""Lakehouse layers: raw Bronze, cleaned Silver, the Gold star schema and its serving copy."""
