"""Writers for JSON files and catalog tables. Each commits its output atomically."""
