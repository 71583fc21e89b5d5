"""Declared schemas and readers for the jobs' input tables and files."""
