"""Sources: the project's tables, typed staging conversion and raw JSON loads."""
