"""Sources: landed city CSV files, season ZIP archives and the season store."""
