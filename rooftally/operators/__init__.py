"""DataFrame-to-DataFrame transformations. They are independent of storage paths and count duplicate rows once."""
