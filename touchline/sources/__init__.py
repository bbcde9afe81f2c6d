"""Readers of the landing zone and sinks of the warehouse."""
