"""Business reports: top products and brands, spend by status, and new user purchases."""
