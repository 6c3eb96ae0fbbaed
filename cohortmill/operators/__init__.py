"""DataFrame-to-DataFrame transformations. These do not read or write a study's storage layers."""
