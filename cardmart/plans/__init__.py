"""Table dependencies and build orchestration for the warehouse."""
