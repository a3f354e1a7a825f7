"""Table maintenance between loads: dictionary renames, purges, change history and extracts."""
