"""Column expressions. Every function here takes and returns ``Column`` objects,
so they stay inside whole-stage code generation."""
