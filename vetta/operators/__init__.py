"""DataFrame-to-DataFrame operators: profiling, classification, rules and checks."""
