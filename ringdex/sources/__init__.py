"""Readers for the registry, the catalogue, ID lists, part files and JDBC."""
