"""Readers for the raw feeds. Each declares an explicit schema and distinguishes malformed input from empty input."""
