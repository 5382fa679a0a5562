"""DataFrame transformations: facts, checks, reports and diagnostics."""
