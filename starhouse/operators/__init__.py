"""General DataFrame operators; they take column names and know nothing about traffic."""
