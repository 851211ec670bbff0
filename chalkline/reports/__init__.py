"""Supporting reports for the ratings: input audits, roll-ups, what-if comparisons and publication."""
