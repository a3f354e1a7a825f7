"""Entity resolution for address spelling variants, linked accounts and substitute products."""
