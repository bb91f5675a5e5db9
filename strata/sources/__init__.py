"""Where data comes from and goes to: raw tables, feed files, the table store."""
