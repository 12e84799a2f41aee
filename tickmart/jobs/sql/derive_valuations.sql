{{valuation_ratios}}
