"""DataFrame operators: counting, checking, reconciling and reporting."""
