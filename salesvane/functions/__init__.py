"""Column expressions for decimal arithmetic, dates, text formatting and business labels."""
