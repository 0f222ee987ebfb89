"""DataFrame-in, DataFrame-out operators of the listing pipeline."""
