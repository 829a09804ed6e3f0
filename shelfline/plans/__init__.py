"""Plans: the retailer's daily jobs, each one declarative DataFrame plan."""
