"""Column expressions: time arithmetic, hashprice, reward lookup, payload checks."""
