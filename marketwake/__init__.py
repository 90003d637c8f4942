"""Data lake, warehouse and analyses for studying how stock and crude oil prices move around geopolitical events."""

__version__ = "0.1.0"
