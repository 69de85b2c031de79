"""Late fees: manually maintained rules, and rule-based or formula-based fee calculation."""
