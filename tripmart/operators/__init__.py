"""Trip operators: validity, deduplication, zone lookups, checks, profiles, reports and sketches."""
