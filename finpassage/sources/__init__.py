"""Readers and writers: landed tables, record files, split datasets and the vector table."""
