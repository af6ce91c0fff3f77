"""File system utilities for small files, directory listings and shared scratch space."""
