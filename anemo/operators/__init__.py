"""DataFrame operators: selection, numbering, cleaning, features, k-means, revisions."""
