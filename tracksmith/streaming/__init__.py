"""streaming of tracksmith."""
