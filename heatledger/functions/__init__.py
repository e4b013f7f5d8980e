"""Column expressions for parsing, timezone-naive timestamps, exact decimal means and display formatting."""
