"""Column expressions: date parts, exact rounding and alert message text."""
