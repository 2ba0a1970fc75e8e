"""Raw source formats and the parsers that convert them to typed rows."""
