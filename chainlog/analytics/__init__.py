"""Analytics models for balances, holders, markets and wallets. Amounts are exact decimal strings."""
