"""Housing analytics: time on market, prices, seasonality and locality comparisons."""
