"""Writers: event CSV, export directories and JDBC tables."""
