"""Graph mining operators, implemented as DataFrame transformations."""
