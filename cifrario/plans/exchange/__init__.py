"""Exchange rates of the official and parallel markets."""
