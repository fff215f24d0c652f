"""Readers for landed tables, monthly files, seeds, snapshot objects, paged feeds and message topics."""
