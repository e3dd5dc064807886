"""Table-level operations composed from DataFrame primitives."""
