"""Lazy DataFrame transformations shared by both versions of the rules."""
