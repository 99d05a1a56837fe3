"""Writers for tables and named files."""
