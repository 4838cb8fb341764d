"""Column expressions: calendar parts of epoch times, text helpers, JSON value coercion."""
