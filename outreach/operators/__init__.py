"""Campaign business rules, implemented as DataFrame transformations."""
