"""Structured Streaming jobs over the shipment feed and the privilege log."""
