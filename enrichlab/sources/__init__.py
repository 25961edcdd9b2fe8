"""Declared schemas and readers for the input tables."""
