"""DataFrame -> DataFrame operators of the market watch."""
