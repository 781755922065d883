"""Generic DataFrame operators, parameterized by column name, with no insurance-specific logic."""
