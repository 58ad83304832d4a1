"""Data sources and sinks: source tables, CSV files, versioned outputs and the warehouse."""
