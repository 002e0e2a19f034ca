"""Readers for the input tables and raw text exports."""
