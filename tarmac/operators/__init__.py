"""Table-in, table-out operators over the flight-delay tables."""
