"""Domain-independent DataFrame operators for joins, search, clustering and data mining."""
