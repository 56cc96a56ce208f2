"""DataFrame transformations that implement the gazetteer's business rules and reports."""
