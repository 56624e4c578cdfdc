"""Column expressions that use only built-in functions and do not depend on the session time zone."""
