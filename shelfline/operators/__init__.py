"""Table operators: the shared business rules and the keyed-table primitives."""
