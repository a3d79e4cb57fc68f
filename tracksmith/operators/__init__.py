"""operators of tracksmith."""
