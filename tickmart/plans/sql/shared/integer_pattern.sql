' *(NULL|[+-]?\d+) *'
