"""DataFrame-to-DataFrame operators: line and record classification, audits, ordering."""
