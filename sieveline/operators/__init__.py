"""Generic operators: row rules, dataset checks, the publication gate, guards and diffs."""
