"""sources of tracksmith."""
