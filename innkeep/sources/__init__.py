"""Typed readers for the reservation tables and parsers for raw request and partner feeds."""
