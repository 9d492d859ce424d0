"""Readers: raw detection feeds, media listings, decoded frames, staging files."""
