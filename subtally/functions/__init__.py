"""Column expressions for text cleaning, date arithmetic and monetary amounts."""
