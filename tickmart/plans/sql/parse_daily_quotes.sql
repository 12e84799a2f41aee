{{payload_quotes}}
