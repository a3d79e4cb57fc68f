"""plans of tracksmith."""
