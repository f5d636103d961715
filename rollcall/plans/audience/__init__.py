"""Member and group analytics: response behaviour, growth and connections."""
