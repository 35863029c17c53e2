"""Writing results: tables, views, history slices and loads."""
