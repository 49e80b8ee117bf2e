"""Extract listings, colour variants and detail rows from the fetch log."""
