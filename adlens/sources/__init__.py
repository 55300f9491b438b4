"""Readers for the campaign tables and the raw campaign export."""
