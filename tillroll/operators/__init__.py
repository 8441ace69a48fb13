"""DataFrame operators: cleaning, current-version merge, global ordering, data checks."""
