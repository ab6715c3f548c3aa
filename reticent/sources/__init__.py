"""Read input tables with their declared schemas and store job outputs."""
