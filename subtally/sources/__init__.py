"""Readers and writers for raw exports, CSV files, stored tables and shared scratch space."""
