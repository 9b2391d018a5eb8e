"""Archive inventory and integrity checks, independent of file format."""
