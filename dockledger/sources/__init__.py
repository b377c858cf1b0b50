"""Table definitions, file formats, and storage readers and writers."""
