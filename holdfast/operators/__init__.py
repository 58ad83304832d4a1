"""DataFrame transformations. They do not read from paths, so they work with any data source."""
