"""Readers and writers for the four planning tables."""
