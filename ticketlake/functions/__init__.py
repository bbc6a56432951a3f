"""Column expressions composed of built-in functions, independent of the session time zone and ANSI mode."""
