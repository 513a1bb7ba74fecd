"""DataFrame transformations that implement business rules independently of table locations."""
