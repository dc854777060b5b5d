"""Readers for review tables, raw review text and wide-column cell exports."""
