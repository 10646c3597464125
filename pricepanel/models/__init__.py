"""Models trained on the price panel."""
