"""Data profiling that compares the raw feeds of all source systems before cleaning."""
