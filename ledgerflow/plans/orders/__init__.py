"""Purchase order payment plans."""
