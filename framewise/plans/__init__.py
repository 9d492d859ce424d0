"""End-to-end jobs: loads, merges, table definitions, sales and run reports."""
