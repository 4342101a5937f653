"""DataFrame transformations for access review rules, with supporting joins and graph traversals."""
