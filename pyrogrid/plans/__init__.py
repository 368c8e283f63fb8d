"""End-to-end jobs composed from the operators, with their staging and outputs."""
