"""Storage I/O for feeds, lookups, intermediate files, the warehouse and databases."""
