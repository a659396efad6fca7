"""Source-agnostic DataFrame operators, parameterized by column names, rules and vocabularies."""
