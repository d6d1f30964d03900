"""Readers of landed input and stored catalogue tables, each with a declared schema."""
