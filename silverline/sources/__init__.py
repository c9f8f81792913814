"""Where data lives: landed inputs, zone tables, file formats and JDBC."""
