"""Business logic for the silver and gold layers, written as DataFrame transformations."""
