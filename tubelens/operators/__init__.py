"""DataFrame-in, DataFrame-out operators over a landing."""
