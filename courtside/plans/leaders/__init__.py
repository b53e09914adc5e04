"""Weekly productivity: totals, leaders, ranks and reports."""
