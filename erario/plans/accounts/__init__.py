"""Account catalogue maintenance: setting legal flags and matching labels that refer to the same account."""
