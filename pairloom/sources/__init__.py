"""Readers for input tables, and writers for results and persisted state."""
