{{issuers}}
