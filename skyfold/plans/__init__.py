"""Plans: output contracts and the batch build that publishes them."""
