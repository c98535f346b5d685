"""Readers for the sales tables and writers for intermediate and output tables."""
