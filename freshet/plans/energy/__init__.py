"""Energy billing: household net energy, month-to-date bills and month-end estimates."""
