"""DataFrame transformations that build the twelve derived tables. Each table is computed per budget."""
