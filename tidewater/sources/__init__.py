"""Reading sources under declared schemas, storage of table versions and ledgers."""
