"""Writers: named documents written by executors, and catalogue tables."""
