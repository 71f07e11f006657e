"""Readers and writers of the input tables, archives and result bundles."""
