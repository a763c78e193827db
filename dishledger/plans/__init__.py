"""Business logic for each warehouse layer, expressed as DataFrame transformations."""
