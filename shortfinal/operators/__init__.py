"""DataFrame transformations: the landing detection pipeline and its skew-resistant helpers."""
