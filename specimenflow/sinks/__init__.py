"""Writers for CSV files, staff reports, catalog tables and database tables."""
