{{balance_sheets}}
