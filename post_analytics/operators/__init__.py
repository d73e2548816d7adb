"""DataFrame-to-DataFrame transformations. Row-wise ones work unchanged on streams."""
