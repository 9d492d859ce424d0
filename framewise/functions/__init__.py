"""Column expressions shared by every job: parsing, geometry, colour, ids, time."""
