"""Analytics that complement the fraud rules: portfolio, card activity, networks and estimates."""
