"""Specs for the mirrored tables, which drive all loads, validation and deletes."""
