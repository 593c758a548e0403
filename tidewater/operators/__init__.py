"""Pure DataFrame operators of the warehouse: temporal reads, keys, merges, checks, ledgers."""
