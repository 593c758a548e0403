"""Column functions: calendar and fiscal attributes, money arithmetic, text forms and schema snapshots."""
