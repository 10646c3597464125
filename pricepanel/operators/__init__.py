"""DataFrame transformations that take prices from raw downloads to a clean returns panel."""
