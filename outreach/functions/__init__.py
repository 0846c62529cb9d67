"""Column expressions for member ids, yyyyMMdd integer dates and delivered documents."""
