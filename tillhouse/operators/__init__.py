"""DataFrame operators: reshaping documents, validation, merges and key checks."""
