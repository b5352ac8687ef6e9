"""Reading and writing the layers: landing zone, bronze, silver, and the fetch."""
