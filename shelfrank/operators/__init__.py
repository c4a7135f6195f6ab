"""DataFrame transformations for the shop's business logic. They do not publish any output."""
