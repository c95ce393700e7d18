"""Readers for landed tables, external bar tables, downloaded files, feed messages and exports."""
