"""Consumer prices: the national index by region and category, and other inflation sources."""
