"""Save and approve claims on deposits, and batch them until they cover the deposit."""
