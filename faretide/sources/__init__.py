"""I/O helpers for reading input tables and delivered files, and writing results."""
