"""Readers and writers for the stored tables and the publishers' on-disk formats."""
