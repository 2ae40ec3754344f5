"""Column expressions for strings, dates and monetary values in ERP and point-of-sale (POS) data."""
