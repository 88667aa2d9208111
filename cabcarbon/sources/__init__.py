"""Readers and writers for landing folders, stored tables, CSV exports and scratch space."""
