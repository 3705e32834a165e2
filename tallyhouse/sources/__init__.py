"""Table definitions and I/O for table directories and XLSX workbooks."""
