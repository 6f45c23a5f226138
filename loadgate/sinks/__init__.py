"""Writers for published files and for tables maintained by jobs."""
