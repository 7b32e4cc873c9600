"""Readers and writers for the raw modality tables and job outputs."""
