"""Output formats: pair lines, quoted CSV and the JSON cluster tree."""
