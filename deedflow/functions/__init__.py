"""Column expressions for one raw sale line: layout, fields, numbers, dates, address, type."""
