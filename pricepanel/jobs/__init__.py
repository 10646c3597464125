"""Batch jobs that apply operators to their input and persist the result."""
