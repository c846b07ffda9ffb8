"""Generic DataFrame operators that take column names and know nothing of the domain."""
