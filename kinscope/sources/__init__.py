"""Document sources: tables, exported files, paginated services and response logs."""
