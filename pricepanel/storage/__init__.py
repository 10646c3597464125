"""Shared storage utilities: safe overwrites, scratch space and tables with atomic commits."""
