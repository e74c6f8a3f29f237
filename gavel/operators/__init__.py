"""DataFrame -> DataFrame operators of the auction."""
