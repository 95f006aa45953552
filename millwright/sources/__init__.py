"""Readers and writers for declared tables, file directories, CSV uploads and versioned outputs."""
