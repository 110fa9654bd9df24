"""DataFrame-to-DataFrame jobs over the reservation tables."""
