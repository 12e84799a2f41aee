{{income_statements}}
