"""Reports on silver beyond the five marts, covering locations, revenue, trends, traffic and the fleet."""
