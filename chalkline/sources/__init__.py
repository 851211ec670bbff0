"""Source table readers, all of which use explicit schemas."""
