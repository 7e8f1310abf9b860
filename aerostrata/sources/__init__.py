"""I/O for tables, report files, landing folders and HTTP."""
