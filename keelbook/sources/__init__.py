"""Readers for the operator's source files and writers for the published data layers."""
