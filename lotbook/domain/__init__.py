"""Domain model: product families, payload fields, grains and published schemas."""
