"""Writers for raw tables and text files."""
