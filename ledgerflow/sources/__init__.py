"""Storage layer for reading and writing tables."""
