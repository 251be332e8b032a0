"""DataFrame transformations that turn raw log text into published metrics."""
