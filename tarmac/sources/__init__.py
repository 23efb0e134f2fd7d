"""Readers and writers for the landed tables and the published outputs."""
