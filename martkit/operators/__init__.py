"""Schema-free DataFrame operators: data-quality checks, type-2 history,
neighbouring rows within a key, and row-level table changes."""
