"""Column expressions for prices, times, symbols and article text."""
