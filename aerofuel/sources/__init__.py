"""Readers for landed tables, raw snapshot files, dimension files and message logs."""
