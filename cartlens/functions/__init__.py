"""Column expressions over addresses, CIDR blocks and raw purchase lines."""
