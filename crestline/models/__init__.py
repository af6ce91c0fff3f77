"""Models trained on the price history and the quote feed."""
