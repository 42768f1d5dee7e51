"""Event sources and parsers that convert wire formats to typed rows."""
