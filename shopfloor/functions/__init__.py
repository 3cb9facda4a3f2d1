"""Scalar column expressions, schemas and rule tables."""
