"""Readers with explicit schemas, and writers for tables, exports and fitted state."""
