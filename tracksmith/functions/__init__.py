"""functions of tracksmith."""
