"""I/O for source files, databases, the warehouse and the shared working directory."""
