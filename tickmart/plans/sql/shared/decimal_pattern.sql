' *(NULL|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *'
