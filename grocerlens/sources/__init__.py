"""Readers for the order tables and the parser for inbound order CSV lines."""
