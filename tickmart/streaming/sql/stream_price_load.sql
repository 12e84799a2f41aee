{{added_prices}}
