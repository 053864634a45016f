"""DataFrame-to-DataFrame transformations of the workforce flow."""
